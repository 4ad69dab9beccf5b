"""Structured Streaming jobs over flow-bill messages, staff files and the growing model table."""
