"""Structured Streaming jobs over arriving snapshot files."""
