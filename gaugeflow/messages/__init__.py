"""The three payload formats: raw device messages, wire-format readings, and search documents.

All functions avoid shuffles and Python UDFs, and support both batch and streaming DataFrames.
"""
