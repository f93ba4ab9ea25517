"""Structured Streaming jobs over a topic of JSON trip messages."""
