"""Data sources and sinks: input directories, warehouse tables, scratch space and databases."""
