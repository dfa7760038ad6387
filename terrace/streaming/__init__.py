"""Structured Streaming loads of the raw arrival files."""
