"""Learned summaries of the pitch table."""
