"""Search, aggregate and export the daily indexes.

These jobs take documents with ``doc_id``, ``index_name`` and ``document``. For indexes stored by
the index writer, filters are pushed down to the typed Parquet columns and no JSON is parsed.
"""
