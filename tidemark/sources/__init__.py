"""Readers and writers: the given tables, landed files, versioned Parquet tables and JDBC."""
