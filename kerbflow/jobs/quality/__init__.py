"""Detect, count and quarantine rows that violate data quality rules."""
