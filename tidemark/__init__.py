"""tidemark: JSON-lines ingestion into keyed tables, with set-based writes and lookups, on Spark.

The library loads customer records that land as JSON-lines files (in batch, or as a
stream driven by arrival notices), validates and types every line, keeps keyed tables
in versioned Parquet or a JDBC database, applies saves, replacements, patches and
deletes as whole-table operations with generated keys, and answers lookups, sorted
pages, counts and JSON exports. Every operation is a DataFrame plan; nothing pulls
table rows through the driver.
"""

__all__ = ["spec"]
