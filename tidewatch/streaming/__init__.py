"""Incremental versions of the ingest and signal cycles on Structured Streaming."""
