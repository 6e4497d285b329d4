"""Streaming jobs that update tables incrementally as bronze files arrive."""
