"""Jobs that ingest source files into landing tables and stage the data."""
