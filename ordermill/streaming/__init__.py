"""Structured Streaming jobs over the order lake."""
