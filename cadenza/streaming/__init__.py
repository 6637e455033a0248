"""Structured Streaming jobs: incremental loads and the continuous track upsert."""
