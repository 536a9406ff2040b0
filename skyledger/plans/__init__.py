"""Batch jobs, grouped by domain.

Each module contains DataFrame transformations and the ``(spark, data_dir)`` queries that run them
against a data directory. A ``.sql`` file defines the equivalent DuckDB query.
"""
