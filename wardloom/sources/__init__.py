"""I/O layer: Parquet tables, atomic commits, CSV files and shared scratch space."""
