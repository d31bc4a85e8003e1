"""Structured Streaming jobs over the arriving rating feed."""
