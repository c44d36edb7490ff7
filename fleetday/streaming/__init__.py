"""Structured Streaming jobs over the landed reservation topic."""
