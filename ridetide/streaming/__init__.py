"""Structured Streaming jobs. Each takes a streaming DataFrame, so its source can be any topic or a replayed table."""
