"""Structured Streaming jobs that incrementally update tables as session files arrive."""
