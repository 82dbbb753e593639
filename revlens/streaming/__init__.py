"""Incremental jobs on Structured Streaming: ratings, counts, keywords and upserts."""
