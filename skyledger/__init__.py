"""Ingest, serve and analyse aircraft position reports on Apache Spark."""
