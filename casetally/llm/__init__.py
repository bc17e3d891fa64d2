"""Operators for preparing language-model training data: filtering, deduplication, mixing, encoding and search.

Each module holds one operator over DataFrames and, below it, a function
``(spark, data_dir)`` that applies it to ``<data_dir>/<table>.parquet``.
"""
