"""Checking landed lines against the load rules and binding them to table columns.

A line's refusal reason is the first that applies:

``malformed_json``  not exactly one JSON object (after dropping a trailing CR and a BOM)
``missing_field``   one of the five keys is absent or JSON null
``bad_int``         id or status is not a strict 32-bit integer (quoted or not)
``too_long``        a string field is over its length limit, in code points
``duplicate_key``   the id is already stored, or is on more than one line that passed the
                    checks above; every copy is refused, so a load never updates a row
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.integers import is_strict_int32, strict_int32
from tidemark.functions.json_text import parse_record
from tidemark.session import materialize, run_folder
from tidemark.spec import CUSTOMER, TableSpec

REASONS = ("malformed_json", "missing_field", "bad_int", "too_long", "duplicate_key")


def parse_lines(lines: DataFrame, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Add ``is_object`` and one text column per table column (see parse_json_lines)."""
    read = lines.withColumn("_read", parse_record(F.col("value"), spec))
    return read.select(*lines.columns, F.col("_read").isNotNull().alias("is_object"),
                       *[F.col("_read")[c.json_key].alias(c.name) for c in spec.columns])


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def check_lines(lines: DataFrame, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Parse lines and add typed columns plus ``pre_reason`` (every reason but duplicate_key).

    Output columns: the input columns, ``is_object``, ``<col>_text`` for every table column,
    the typed table columns, and ``pre_reason``.
    """
    parsed = parse_lines(lines, spec)
    text = {c.name: F.col(c.name) for c in spec.columns}
    renamed = parsed.select(*lines.columns, "is_object",
                            *[text[c.name].alias(f"{c.name}_text") for c in spec.columns])
    t = {c.name: F.col(f"{c.name}_text") for c in spec.columns}
    int_cols = [c for c in spec.columns if c.spark_type == "int"]
    str_cols = spec.string_columns
    missing = _any([t[c.name].isNull() for c in spec.columns if c.required_on_load])
    bad_int = _any([~is_strict_int32(t[c.name]) for c in int_cols])
    too_long = _any([F.length(t[c.name]) > c.max_length for c in str_cols if c.max_length])
    pre_reason = (F.when(~F.col("is_object"), F.lit("malformed_json"))
                  .when(missing, F.lit("missing_field"))
                  .when(bad_int, F.lit("bad_int"))
                  .when(too_long, F.lit("too_long")))
    typed = [strict_int32(t[c.name]).alias(c.name) if c.spark_type == "int" else t[c.name].alias(c.name)
             for c in spec.columns]
    return renamed.select("*", *typed, pre_reason.alias("pre_reason"))


def key_flags(candidates: DataFrame, stored: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per candidate key: ``copies`` among candidates and whether the key is ``stored``.

    One row per distinct candidate key. Counting is a partial (map-side) aggregate, so a key
    repeated on a third of all lines still costs one row per task before the shuffle. The flags are
    written, so that joining them back to the lines is a join of its own, whose hot keys Spark
    splits over several tasks.
    """
    counts = candidates.groupBy(F.col(key).cast("bigint").alias(key)).agg(F.count("*").alias("copies"))
    # The stored keys are cut down to the candidates first, so a small load leaves the stored table in place.
    stored_keys = stored.select(F.col(key).cast("bigint").alias(key)).join(counts.select(key), key, "left_semi")
    stored_keys = stored_keys.distinct().withColumn("stored", F.lit(True))
    flags = counts.join(stored_keys, key, "left").select(key, "copies", F.coalesce("stored", F.lit(False)).alias("stored"))
    return materialize(flags, run_folder(candidates.sparkSession, "key-flags") + "/flags")


def with_reasons(checked: DataFrame, stored: DataFrame, key: str = "customer_id") -> DataFrame:
    """Add ``reason`` to checked lines, adding duplicate_key against ``stored`` and the load itself.

    Only lines that passed the per-line checks take part in the key join, so malformed lines
    (whose key is null) never pile up in one join partition.
    """
    good = checked.where(F.col("pre_reason").isNull())
    bad = checked.where(F.col("pre_reason").isNotNull())
    flags = key_flags(good, stored, key)
    joined = good.join(flags, good[key].cast("bigint") == flags[key], "left").drop(flags[key])
    dup = F.col("stored") | (F.col("copies") > 1)
    good_out = joined.select(*checked.columns, F.when(dup, F.lit("duplicate_key")).alias("reason"))
    bad_out = bad.select(*checked.columns, F.col("pre_reason").alias("reason"))
    return good_out.unionByName(bad_out)


def bind_columns(checked: DataFrame, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Rows that pass the per-line checks, as table columns in table order with their source line."""
    return checked.where(F.col("pre_reason").isNull()).select(
        "file_name", "generation", "line_no", *[F.col(c) for c in spec.names])


def ordered_file_reasons(checked: DataFrame, file_order: str, stored_keys: DataFrame,
                         key: str = "customer_id") -> DataFrame:
    """Reasons for lines of several files loaded one after another, as one set-based step.

    ``checked`` holds lines of several files (``check_lines`` output) with a column
    ``file_order`` that orders the files (any comparable type, equal within a file).
    Loading file by file, each against the table the earlier files left, refuses a good
    line's id when it is stored, when it is on more than one good line of the same file, or
    when an earlier file added it. An earlier file adds an id exactly when it holds the id
    on one good line and the id is not stored, so the file that adds an id is the earliest
    file holding it exactly once. That is a grouped minimum per id, so the result is exact
    without a sequential pass over the files. ``stored_keys`` has one column ``key``.
    """
    good = checked.where(F.col("pre_reason").isNull())
    bad = checked.where(F.col("pre_reason").isNotNull())
    k = F.col(key).cast("bigint")
    per_file = good.groupBy(k.alias("_k"), F.col(file_order).alias("_f")).agg(F.count("*").alias("_copies"))
    owner = (per_file.where(F.col("_copies") == 1).groupBy("_k")
             .agg(F.min("_f").alias("_owner")))
    stored = stored_keys.select(F.col(key).cast("bigint").alias("_k")).distinct().withColumn("_stored", F.lit(True))
    flags = (per_file.join(owner, "_k", "left").join(stored, "_k", "left")
             .select("_k", "_f", (F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("_copies") > 1)
                                  | ~F.coalesce(F.col("_owner") == F.col("_f"), F.lit(False))).alias("_dup")))
    # Written for the same reason as ``key_flags``.
    flags = materialize(flags, run_folder(checked.sparkSession, "key-flags") + "/flags")
    joined = good.join(flags, (k == flags["_k"]) & (F.col(file_order) == flags["_f"]), "left")
    good_out = joined.select(*checked.columns, F.when(F.col("_dup"), F.lit("duplicate_key")).alias("reason"))
    bad_out = bad.select(*checked.columns, F.col("pre_reason").alias("reason"))
    return good_out.unionByName(bad_out)
