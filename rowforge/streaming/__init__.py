"""Structured Streaming jobs: feed deduplication, daily activity rollup, continuous landing ingestion."""
