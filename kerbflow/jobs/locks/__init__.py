"""Diagnose lock conflicts from exported snapshots of database sessions."""
