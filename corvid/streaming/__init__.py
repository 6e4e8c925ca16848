"""Structured Streaming versions of the trip and record jobs."""
