"""Structured Streaming jobs over arriving viewing records."""
