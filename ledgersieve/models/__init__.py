"""Data quality checks based on models trained on historical deliveries."""
