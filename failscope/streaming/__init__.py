"""Structured Streaming jobs over the live feed."""
