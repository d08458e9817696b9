"""Structured Streaming jobs for incoming visits and requests."""
