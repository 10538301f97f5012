"""Storage layouts that make small changes, joins and key checks cheap on large tables."""
