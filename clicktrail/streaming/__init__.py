"""Structured Streaming jobs over the click message feed."""
