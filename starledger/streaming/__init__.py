"""Structured Streaming jobs that update tables incrementally as files and records arrive."""
