"""Readers and parsers for landed injury payloads and publisher pages."""
