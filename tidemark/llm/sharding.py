"""Deal rows to the shards of a storage tree: regions hold racks, racks hold shards.

A row's key draws one child at each level: every child hashes the key to a number, weighted by the room
below it, and the largest wins. A child's draw depends on nothing but itself, so a change of weight
moves rows only into or out of the subtree that holds it; everything elsewhere stays. A new region
takes rows only into itself.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


@dataclass(frozen=True)
class Shard:
    """A shard's place in the tree and its share of the rows; one without weight takes none."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Equal shards, ``shards`` in every one of ``racks`` racks of every region, numbered from 0."""
    return [Shard(n, f"region{n // (racks * shards)}", f"rack{n // shards % racks}")
            for n in range(regions * racks * shards)]


def add_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", "rack0", weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard that ``key`` draws. Equal keys of one type share a shard; so do all nulls."""
    below: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for s in tree:
        if s.weight > 0:
            path = ["", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.number}"]
            for parent, child in zip(path, path[1:]):
                below[parent][child] += s.weight
    if not below:
        raise ValueError("no shard has a weight")
    children = F.create_map(*[c for parent, kids in below.items() for c in (
        F.lit(parent), F.array(*[F.struct(F.lit(k).alias("path"), F.lit(w).alias("weight")) for k, w in kids.items()]))])

    def draw(child: Column) -> Column:
        # Uniform in (0, 1), so that the logarithm over the weight is largest in proportion to the weight.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.log(uniform) / child["weight"]).alias("draw"), child["path"].alias("path"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_max(F.transform(F.element_at(children, node), draw))["path"]
    return F.substring_index(node, "/", -1).cast("int")


def number_slots(rows: DataFrame, shard: Column, work: str) -> DataFrame:
    """Columns ``row`` (all columns of ``rows``), ``shard`` and ``slot``, which counts the rows of a shard from 0.

    Every task writes its rows sorted by shard. The slots then follow from one count for each task and
    shard, so no row leaves its task and no shard has to pass through one. Repeated rows get a slot each.
    """
    placed = rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"), shard.alias("shard"))
    seen = materialize(placed.sortWithinPartitions("shard").withColumn("at", F.monotonically_increasing_id()), work)
    seen = seen.withColumn("task", F.shiftrightunsigned("at", 33))
    counts = seen.groupBy("task", "shard").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    moved = counts.select("task", "shard", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("by"))
    return seen.join(moved, ["task", "shard"]).select("row", "shard", (F.col("at") + F.col("by")).alias("slot"))


def write_shards(rows: DataFrame, shard: Column, folder: str) -> None:
    """Write the rows as Parquet, those of a shard in a folder of its own named ``_shard=<number>``."""
    rows.withColumn("_shard", shard).write.partitionBy("_shard").parquet(folder)
