"""Structured Streaming: file sources, running aggregates, snapshots and exactly-once ingest."""
