"""Statement-level audit trail for the node disposal table."""
