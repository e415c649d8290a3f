"""Structured Streaming jobs that keep reports current as new table files arrive."""
