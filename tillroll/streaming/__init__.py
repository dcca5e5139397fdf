"""Structured Streaming jobs that incrementally update tables as line items and files arrive."""
