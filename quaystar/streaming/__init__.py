"""Structured Streaming jobs over report tables arriving as files."""
