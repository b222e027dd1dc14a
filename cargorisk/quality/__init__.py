"""Data quality checks and pre-load validation."""
