"""Structured Streaming jobs over newly arrived archive files."""
