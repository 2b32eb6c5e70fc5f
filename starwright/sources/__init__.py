"""I/O for JSON responses, Parquet tables and the transactional table store."""
