"""The snapshot and CSV producers, and a standalone query for each ingest step."""
