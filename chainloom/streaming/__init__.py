"""Structured Streaming jobs: the producer, the raw load and the live tables."""
