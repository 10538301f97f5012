"""Reports on collections, collectors, clients and plants."""
