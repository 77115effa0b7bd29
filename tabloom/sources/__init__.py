"""Readers and writers: Parquet inputs with explicit schemas, CSV, JDBC, catalog tables and keyed tables."""
