"""Structured Streaming jobs over the posting event log."""
