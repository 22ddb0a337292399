"""Structured Streaming jobs over arriving payments and decisions."""
