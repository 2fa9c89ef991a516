"""Structured Streaming jobs that incrementally update tables as vendor files arrive."""
