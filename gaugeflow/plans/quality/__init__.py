"""Data quality checks for the lake and indexes."""
