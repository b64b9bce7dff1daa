"""Structured Streaming jobs over rating files as they land."""
