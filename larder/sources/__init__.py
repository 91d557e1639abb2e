"""I/O for dump files, their columnar cache, versioned Parquet tables and scratch storage."""
