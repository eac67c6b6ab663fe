"""Structured Streaming jobs over the request and page tables."""
