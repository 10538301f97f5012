"""Rollups over the material catalogue and team hierarchies, and triple store inference."""
