"""Structured Streaming jobs: micro-batches with state kept in tables."""
