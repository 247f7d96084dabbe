"""Helpers shared by the operators on texts: short batches, and joins that leave most texts where they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import configure

#: Rows in one Arrow batch. Texts can be long, so batches are kept short to bound a task's memory.
BATCH_ROWS = 500


def text_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key (as ``id``) and the text (null becomes empty) of ``df``, read in short batches."""
    short_batches(df)
    return df.select(F.col(key).alias("id"), text_of(df, text).alias("text"))


def text_of(df: DataFrame, text: str) -> Column:
    return F.coalesce(df[text], F.lit(""))


def short_batches(df: DataFrame, rows: int = BATCH_ROWS) -> None:
    configure(df.sparkSession).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def map_by_id(rows: DataFrame, make: Callable[[Iterator], Iterator], columns: str) -> DataFrame:
    """``rows.mapInPandas`` for rows with an ``id`` of any type, which ``make`` gets and gives as text.

    Pandas would turn a column of long numbers with a null among them into rounded ones.
    """
    kind = rows.schema["id"].dataType
    made = rows.withColumn("id", rows["id"].cast("string")).mapInPandas(make, f"id string, {columns}")
    return made.withColumn("id", made["id"].cast(kind))


def keep_rows(df: DataFrame, verdict: Column) -> DataFrame:
    """Rows of ``df`` with a true ``verdict``, which is computed once a row; any column names are fine."""
    short_batches(df)
    both = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), verdict.alias("keep"))
    return both.where("keep").select("row.*")


#: Rows are first sieved by this many hash values, so that only those with a partner are shuffled.
SIEVE = 1 << 20


def sieved(rows: DataFrame, keyed: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """The rows whose keys may occur in ``keyed``, or with ``left_anti`` those whose keys have no such hash.

    Every task gets the hash values of ``keyed``, a table of at most ``SIEVE`` small rows.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(SIEVE)).cast("int")
    some = F.broadcast(keyed.select(bucket.alias("_bucket")).distinct())
    return rows.withColumn("_bucket", bucket).join(some, "_bucket", how).drop("_bucket")


def with_texts(rows: DataFrame, keyed: DataFrame, how: str = "inner") -> DataFrame:
    """Join what is known of some documents, by ``id`` and ``sum``, to their texts; most others are not shuffled."""
    some, k = sieved(rows, keyed, ["id", "sum"]), keyed.withColumnsRenamed({"id": "_id", "sum": "_sum"})
    return some.join(k, F.col("id").eqNullSafe(F.col("_id")) & (F.col("sum") == F.col("_sum")), how)
