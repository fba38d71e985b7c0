"""Structured Streaming jobs that process the feeds as their files arrive."""
