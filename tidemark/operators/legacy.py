"""Bringing the older customer copy into the current schema, merging and reconciling it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.spec import CUSTOMER, TableSpec

COMPARED = ["customer_name", "reg_email", "reg_mob"]


def conform(df: DataFrame, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Columns of ``spec`` in table order, matched by name; missing ones are null."""
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        t = "bigint" if c.is_key else c.spark_type
        cols.append((F.col(c.name) if c.name in present else F.lit(None)).cast(t).alias(c.name))
    return df.select(*cols)


def merge_missing(current: DataFrame, legacy: DataFrame, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Current rows unchanged, plus legacy rows whose key the current table lacks."""
    key = spec.key
    missing = legacy.join(current.select(key), key, "left_anti")
    return conform(current, spec).unionByName(conform(missing, spec))


def reconcile(legacy: DataFrame, current: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per legacy key: whether it is current, and which compared columns differ (null-safe)."""
    cur = current.select(key, F.lit(True).alias("in_current"),
                         *[F.col(c).alias(f"_cur_{c}") for c in COMPARED])
    j = legacy.join(cur, key, "left")
    inc = F.coalesce(F.col("in_current"), F.lit(False))
    diffs = F.array(*[F.when(inc & ~F.col(c).eqNullSafe(F.col(f"_cur_{c}")), F.lit(c)) for c in COMPARED])
    return j.select(F.col(key).cast("bigint").alias(key), inc.alias("in_current"),
                    F.filter(diffs, lambda x: x.isNotNull()).alias("differs"))


def evolve_table(spark: SparkSession, legacy: DataFrame, spec: TableSpec, location: str,
                 table_name: str) -> DataFrame:
    """Keep ``legacy`` as a Parquet table at ``location`` and evolve it to ``spec`` in place.

    The table is created if absent from the legacy rows as they are; missing columns are
    added to the table definition only (``ALTER TABLE ... ADD COLUMNS``), so old files are not
    rewritten and read the new columns as null. The result is read with columns in table order.
    """
    if not spark.catalog.tableExists(table_name):
        legacy.write.mode("errorifexists").parquet(location)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} USING parquet LOCATION '{location}'")
    have = {f.name for f in spark.table(table_name).schema.fields}
    add = [c for c in spec.columns if c.name not in have]
    if add:
        cols = ", ".join(f"{c.name} {'bigint' if c.is_key else c.spark_type}" for c in add)
        spark.sql(f"ALTER TABLE {table_name} ADD COLUMNS ({cols})")
    t = spark.table(table_name)
    return t.select(*[F.col(c.name).cast("bigint" if c.is_key else c.spark_type).alias(c.name)
                      for c in spec.columns])
