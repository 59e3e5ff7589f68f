"""Structured Streaming jobs that incrementally update tables and stores as files arrive."""
