"""Data lake queries for dashboards and reporting tools."""
