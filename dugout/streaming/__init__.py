"""Structured Streaming jobs over landed pitch files."""
