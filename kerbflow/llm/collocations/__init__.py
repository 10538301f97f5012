"""Collocation extraction from exact, corpus-wide n-gram counts."""
