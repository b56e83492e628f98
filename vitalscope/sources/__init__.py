"""Table schemas, readers and model storage."""
