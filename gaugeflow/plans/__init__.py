"""Batch jobs, organized as one package per domain.

Each package contains functions that operate on DataFrames and tables. Its ``queries`` module runs
them on a fleet's data with standard parameters, and ``.sql`` files provide the reference SQL.
"""
