"""Preparation of text corpora for training: duplicates, leaks, filters, formats and tokens."""
