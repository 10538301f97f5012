"""Restartable workflows that run all the jobs for a schema in dependency order."""
