"""Structured Streaming jobs with resumable progress."""
