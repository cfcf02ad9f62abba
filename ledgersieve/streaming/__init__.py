"""Structured Streaming jobs that update exports and data quality checks as files arrive."""
