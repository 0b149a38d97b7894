"""I/O and storage: declared inputs, persisted tables, warehouse name resolution and intermediate results."""
