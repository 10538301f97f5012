"""Layout, reports and joins for the collection table fragmented across two nodes."""
