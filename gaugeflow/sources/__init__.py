"""Data sources and sinks: logs, tables, snapshots and shared scratch space."""
