"""Structured Streaming jobs over the click input topic."""
