"""Streaming jobs that incrementally update tables as bronze files arrive."""
