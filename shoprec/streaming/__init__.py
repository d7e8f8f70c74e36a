"""Structured Streaming jobs that update tables from reviews, cache writes and requests."""
