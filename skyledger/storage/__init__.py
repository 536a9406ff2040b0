"""Parquet tables and output directories whose writes are safe to retry after a failure."""
