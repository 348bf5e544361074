"""Structured Streaming pipelines that update tables incrementally as feed files arrive."""
