"""Structured Streaming jobs over the landing folder and delivered rows."""
