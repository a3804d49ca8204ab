"""DataFrame-to-DataFrame operators of the shop's analytics and recommendation jobs."""
