"""Structured Streaming jobs that incrementally maintain tables as downloads and updates arrive."""
