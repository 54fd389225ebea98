"""Structured Streaming jobs over the panel arriving as files."""
