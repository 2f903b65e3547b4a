"""Data quality checks and metrics for ingested trips."""
