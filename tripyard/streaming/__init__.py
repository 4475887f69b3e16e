"""Structured Streaming jobs over trip rows as deliveries arrive."""
