"""Structured Streaming jobs that incrementally update tables as pages and changes arrive."""
