"""Structured Streaming jobs over landed vendor files."""
