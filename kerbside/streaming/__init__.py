"""Structured Streaming jobs that incrementally update tables as records and workbooks arrive."""
