"""Exact global positions without a single-partition window.

A plain ``row_number()`` over the whole table runs in one task. Here the rows are range
partitioned on the sort order and sorted within each partition, so partition ``p`` holds a
contiguous slice of the order. Each row is tagged with its partition and its index inside
the partition, the tagged rows are written once, and a table with one row per partition
gives each partition its starting offset. A row's position is its partition offset plus
its index. The result is exact, does not depend on how Spark splits the data, and the only
data that is gathered in one place is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list[Column], work_path: str, name: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based bigint column ``name`` giving each row's place in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to be unique.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()), work_path)
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    # One row per partition: the running sum is over a table of at most ``n`` rows.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
            .drop("_part", "_offset", "_mid"))



def running_aggregates(df: DataFrame, order: list[str], aggs: dict[str, tuple[str, str]], work_path: str,
                       inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """``df`` with running sums or maxima along ``order`` (which must be unique).

    ``aggs`` maps an output name to ``("sum" | "max", column)``. With ``inclusive`` the row
    itself counts, otherwise only earlier rows do (a missing maximum is null, a missing sum 0).
    Rows are range partitioned on ``order``; a table with one row per slice gives every
    slice the total of all slices before it, and a window over each slice alone adds the
    earlier rows of the same slice. No step gathers the rows in one task.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(df.repartitionByRange(n, *[F.col(c) for c in order])
                         .withColumn("_part", F.spark_partition_id()), work_path)
    fns = {"sum": F.sum, "max": F.max}
    per_slice = tagged.groupBy("_part").agg(*[fns[f](c).alias(f"_s{name}") for name, (f, c) in aggs.items()])
    before_slice = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: these windows run over at most ``n`` rows.
    earlier = per_slice.select("_part", *[fns[f](f"_s{name}").over(before_slice).alias(f"_e{name}")
                                          for name, (f, _) in aggs.items()])
    frame = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                     0 if inclusive else -1)
    out = tagged.join(F.broadcast(earlier), "_part")
    for name, (f, c) in aggs.items():
        within = fns[f](c).over(frame)
        if f == "sum":
            value = F.coalesce(F.col(f"_e{name}"), F.lit(0)) + F.coalesce(within, F.lit(0))
        else:
            value = F.greatest(F.col(f"_e{name}"), within)
        out = out.withColumn(name, value)
    return out.drop("_part", *[f"_e{name}" for name in aggs])


def max_before(df: DataFrame, order: str, value: str, work_path: str, name: str = "max_before") -> DataFrame:
    """``df`` with ``name``: the greatest ``value`` among rows earlier in ``order`` (unique)."""
    return running_aggregates(df, [order], {name: ("max", value)}, work_path, inclusive=False)


def segmented_scan(df: DataFrame, key: str, order: str, work_path: str, maxes: dict[str, Column],
                   leads: dict[str, str], count_name: str = "_n", partitions: int | None = None) -> DataFrame:
    """Per ``key``, in ``order`` (unique within a key): running maxima, the row's 1-based
    number and the next row's value of some columns, without a window over a whole key.

    ``maxes`` maps an output name to an expression whose running maximum (this row
    included) is wanted; ``leads`` maps an output name to a column whose value on the next
    row of the same key is wanted (null on the last). Rows are range partitioned on
    (key, order), so one key's rows, however many, are spread over consecutive slices.
    Windows run within one slice and key only. A table with one row per (slice, key) then
    gives every slice what the earlier slices of its key hold (running maxima and counts)
    and the first row of the next slice of its key (for the next-row values); a key spans at
    most as many rows of that table as there are slices.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    src = df.select("*", *[e.alias(f"_mx_{k}") for k, e in maxes.items()])
    tagged = materialize(src.repartitionByRange(n, F.col(key), F.col(order))
                         .withColumn("_part", F.spark_partition_id()), work_path)
    within = Window.partitionBy("_part", key).orderBy(order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    first_of = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c).alias(f"_l_{k}") for k, c in leads.items()]))
    per_slice = tagged.groupBy("_part", key).agg(
        F.count("*").alias("_cnt"), first_of.alias("_first"),
        *[F.max(f"_mx_{k}").alias(f"_smx_{k}") for k in maxes])
    by_key = Window.partitionBy(key).orderBy("_part")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    carries = per_slice.select(
        "_part", key,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_key).alias("_next_first"),
        *[F.max(f"_smx_{k}").over(before).alias(f"_cmx_{k}") for k in maxes])
    out = tagged.join(carries, ["_part", key])
    out = out.withColumn(count_name, F.col("_before") + F.row_number().over(within))
    for k in maxes:
        out = out.withColumn(k, F.greatest(F.col(f"_cmx_{k}"), F.max(f"_mx_{k}").over(upto)))
    for k, c in leads.items():
        # A struct is null only when there is no next row in the slice, even if the value is.
        nxt = F.lead(F.struct(F.col(c).alias("v"))).over(within)
        out = out.withColumn(k, F.when(nxt.isNull(), F.col(f"_next_first._l_{k}")).otherwise(nxt.getField("v")))
    drop = ["_part", "_before", "_next_first", *[f"_mx_{k}" for k in maxes], *[f"_cmx_{k}" for k in maxes]]
    return out.drop(*drop)
