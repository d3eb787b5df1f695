"""Structured Streaming queries: stream scoring and running route counts."""
