"""New versions of Parquet tables that share every file they don't change.

A version is a list of files. Taking some records out of a table rewrites only the files that hold
one of them; all others stay where and as they are, and the new version names them.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(rows: DataFrame) -> set[str]:
    """The files in the column ``_file``: no longer a list than Spark's driver makes to read the table."""
    return {unquote(r[0]) for r in rows.select("_file").distinct().collect()}


def without_records(table: DataFrame, listed: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Write the version of ``table`` (read from Parquet files) without the rows whose ``keys`` are ``listed``.

    ``folder`` gets the rewritten files and the new version's list of files. All copies of a listed row
    go; a row with a null key stays. Returns the new version, read back from its list.
    """
    spark = table.sparkSession
    file = F.col("_metadata.file_path").alias("_file")
    every = _files(table.select(file))
    hit = _files(table.select(*keys, file).join(listed, keys, "left_semi"))
    kept = sorted(every - hit)
    if hit:
        rest = spark.read.schema(table.schema).parquet(*sorted(hit)).join(listed.select(*keys), keys, "left_anti")
        rest.select(*table.columns).write.parquet(f"{folder}/rewritten")
        kept += sorted(_files(spark.read.parquet(f"{folder}/rewritten").select(file)))
    spark.createDataFrame([(f,) for f in kept], "value string").coalesce(1).write.text(f"{folder}/files")
    return read_files(spark, folder, table)


def read_files(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """The version whose list of files lies in ``folder``, with the columns of ``like``."""
    files = [r[0] for r in spark.read.text(f"{folder}/files").collect()]
    return spark.read.schema(like.schema).parquet(*files) if files else like.limit(0)
