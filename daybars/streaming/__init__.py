"""Incremental jobs: Structured Streaming micro-batches that keep the stored tables current."""
