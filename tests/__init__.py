"""Library test suite. Requires TEST_DATA_DIR, the directory containing sf0.001 to sf0.1."""
