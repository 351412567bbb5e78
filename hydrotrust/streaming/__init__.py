"""Streaming jobs: the tender feed read as a stream and kept current by upsert."""
