"""Structured Streaming jobs that update the warehouse and its aggregates as files arrive."""
