"""Structured Streaming jobs that incrementally update stored results and handle arbitrarily late data."""
