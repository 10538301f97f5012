"""Tests for persisted job output, and for results that cannot be expressed in SQL."""
