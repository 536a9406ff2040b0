"""Data quality reports on feed errors and records dropped by the main job."""
