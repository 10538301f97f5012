"""Tests for data reading, storage and remote access."""
