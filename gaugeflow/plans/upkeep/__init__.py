"""Maintenance jobs that modify the data stores.

Each job stages only the affected partitions and then swaps them in. An interrupted run leaves
either an unchanged table or a pending swap that the next job completes, so jobs are safe to rerun.
"""
