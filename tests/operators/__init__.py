"""Operator tests, mostly against sequential reference implementations."""
