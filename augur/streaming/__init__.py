"""Structured Streaming jobs over the rating log."""
