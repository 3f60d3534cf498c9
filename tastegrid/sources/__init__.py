"""I/O for CSV exports, Parquet tables, versioned folders and the shared scratch space."""
