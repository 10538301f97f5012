"""Jobs that apply inserts, updates, merges or deletes to a table and write the result."""
