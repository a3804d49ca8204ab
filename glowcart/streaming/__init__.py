"""Structured Streaming jobs: collection, live preprocessing, ordered delivery and live dashboards.

Every operator takes a streaming DataFrame and returns one; runners start the query against a
checkpoint folder, so a stopped job resumes from its last committed micro-batch.
"""
