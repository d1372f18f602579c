"""Table I/O: declared schemas, Parquet inputs, marts and scratch storage."""
