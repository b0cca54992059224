"""Structured Streaming jobs that consume the order change feed."""
