"""Structured Streaming jobs: incremental totals and continuous line ingest."""
