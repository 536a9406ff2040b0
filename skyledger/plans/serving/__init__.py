"""Maintenance, history and dashboard data for the current aircraft table."""
