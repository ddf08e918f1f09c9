"""Structured Streaming jobs that incrementally update tables as trips and requests arrive."""
