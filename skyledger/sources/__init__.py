"""Readers for data directories, raw files and message topics."""
