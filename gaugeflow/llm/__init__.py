"""Text preprocessing for language model training: filtering, deduplication, search and packing.

Operators take DataFrames and read only the columns they specify, usually ``doc_id`` (an integer)
and ``text``. Extra columns may have any name: operators that return documents pass them through
unchanged, and the rest ignore them. Nothing outside this package depends on it.
"""
