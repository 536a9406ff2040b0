"""Transformations from raw feeds to served flight records, shared by batch and streaming jobs."""
