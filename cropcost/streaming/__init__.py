"""Structured Streaming jobs that keep merged tables current."""
