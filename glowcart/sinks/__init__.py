"""Writers: the event lake, warehouse day partitions, the interaction store and the cache snapshot."""
