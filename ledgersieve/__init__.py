"""Duplicate analysis, validation and export of Parquet deliveries on Apache Spark."""

from ledgersieve.feed import Feed, resolve_key

__all__ = ["Feed", "resolve_key"]
