"""Transformations that validate, profile and clean delivered rows."""
