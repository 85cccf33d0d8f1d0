"""Structured Streaming jobs over the files that arrive in a watched folder."""
