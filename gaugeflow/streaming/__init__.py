"""Structured Streaming jobs that consume the raw log and the readings log.

Every ``start_*`` function takes a log, its outputs and ``StreamOptions``, and returns the running
query. Results are independent of micro-batch boundaries and job restarts.

Per-series state is small and kept in Spark's state store. Each batch is pre-aggregated before the
stateful step so that a hot series never overloads one task. Outputs are plain Parquet tables: a
batch either appends to them or overwrites the affected partitions.

``followers`` connects each job to its tables for the CLI and the predefined queries.
"""
