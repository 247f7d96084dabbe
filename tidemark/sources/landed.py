"""Landed JSON-lines files: one row per physical line, current versions, and file reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions.json_text import BOM

LINE_KEY = ["file_name", "generation", "line_no"]

LINE_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("generation", LongType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("value", StringType(), False),
])


def last_path_part(name: Column) -> Column:
    return F.element_at(F.split(name, "/"), -1)


def is_skipped_name(name: Column) -> Column:
    """Hidden or temporary objects: the last path part starts with ``_`` or ``.``."""
    part = last_path_part(name)
    return part.startswith("_") | part.startswith(".")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, generation, line_no); rows captured twice are identical copies."""
    return lines.dropDuplicates(LINE_KEY)


def current_lines(lines: DataFrame, skip_hidden: bool = True) -> DataFrame:
    """Distinct lines of the latest generation of every file name, hidden names left out.

    The latest generation per name is a small aggregate (one row per file name); the join
    back to the lines lets adaptive execution broadcast it when it is small and split the
    large backfill file across tasks otherwise.
    """
    if skip_hidden:
        lines = lines.where(~is_skipped_name(F.col("file_name")))
    latest = lines.groupBy("file_name").agg(F.max("generation").alias("generation"))
    return distinct_lines(lines.join(latest, ["file_name", "generation"], "left_semi"))


# A landing folder keeps each object version as text files under
# ``<root>/g=<generation>/f=<object name>/``; Spark escapes the name in the folder name.
LANDING_SCHEMA = "value string, g bigint, f string"


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read a landing folder as one row per physical line.

    Lines end at LF or CR LF, neither kept; a CR inside a line is kept; blank lines are kept
    as empty strings; a byte-order mark at the start of a file is dropped. ``line_no`` is the
    1-based line number in the file. Files are split across tasks as usual: each split's
    lines are counted, the counts are summed per file in split order (a table with one row
    per split), and each line adds its position within its split. No file is read by one task
    as a whole and no row passes through the driver.
    """
    return number_lines(text_rows(spark.read.schema(LANDING_SCHEMA).option("lineSep", "\n").text(root)))


def text_rows(df: DataFrame) -> DataFrame:
    """Raw text rows of a landing folder with their object, split and read position."""
    return (df.select("value", F.col("f").alias("file_name"), F.col("g").alias("generation"),
                      F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_block_start").alias("block_start"))
            .withColumn("_row", F.monotonically_increasing_id()))


def number_lines(raw: DataFrame) -> DataFrame:
    """Turn ``text_rows`` output into (file_name, generation, line_no, value)."""
    from pyspark.sql import Window

    per_split = raw.groupBy("path", "block_start").agg(F.count("*").alias("n"))
    # One row per file split: the running sum within a file covers its few splits.
    offsets = per_split.withColumn(
        "before",
        F.coalesce(F.sum("n").over(Window.partitionBy("path").orderBy("block_start")
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("path", "block_start", "before")
    within = Window.partitionBy("path", "block_start").orderBy("_row")
    numbered = (raw.join(offsets, ["path", "block_start"])
                .withColumn("line_no", (F.col("before") + F.row_number().over(within)).cast("int")))
    value = F.regexp_replace(F.col("value"), "\r\\z", "")
    value = F.when(F.col("line_no") == 1, F.regexp_replace(value, "^" + BOM, "")).otherwise(value)
    return numbered.select("file_name", "generation", "line_no", value.alias("value"))
