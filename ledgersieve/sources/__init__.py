"""Readers for delivery folders, their Parquet footers and stored tables."""
