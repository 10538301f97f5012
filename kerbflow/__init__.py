"""Spark jobs for waste collection records: loads, limits, audits, roll-ups and reports."""

__version__ = "0.1.0"
