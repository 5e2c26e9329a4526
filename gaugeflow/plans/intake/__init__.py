"""Data quality for incoming log messages: validation, repair, schema and timing."""
