"""Structured Streaming jobs over the response log and the load tables."""
