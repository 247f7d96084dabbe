"""Connected components of an undirected graph, by contracting edges until none is left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its least node.

    ``edges`` has two bigint columns, one row or more per link in either direction; rows with a
    null end and links of a node with itself add nothing. Each round maps every node to the
    best-ranked node among itself and its neighbours and replaces the edges by the links
    between those representatives. Odd rounds rank by id, which settles stars around their
    least node at once; even rounds rank by a hash drawn anew for each round, which
    shortens any chain by a constant share, whatever the order of its ids. So the number of rounds grows
    with the logarithm of the longest chain, and each round handles fewer edges. A node with
    very many links is a partial minimum before any shuffle, never a list. Every round is
    written to ``work``, so a lost executor re-reads it.
    """
    a, b = edges.columns
    left = edges.select(F.col(a).cast("bigint").alias("a"), F.col(b).cast("bigint").alias("b")).where("a <> b")
    left = materialize(left.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                       f"{work}/edges-0")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        n = len(steps)
        rank = (lambda c: F.xxhash64(F.lit(n), c)) if n % 2 else (lambda c: c)
        both = left.union(left.select("b", "a"))
        best = both.groupBy("a").agg(F.min(F.struct(rank(F.col("b")).alias("r"), F.col("b").alias("id"))).alias("m"))
        own = F.struct(rank(F.col("a")).alias("r"), F.col("a").alias("id"))
        step = materialize(best.select(F.col("a").alias("node"), F.least("m", own)["id"].alias("parent")),
                           f"{work}/step-{n}")
        steps.append(step)
        ends = (left.join(step.toDF("a", "pa"), "a").join(step.toDF("b", "pb"), "b").where("pa <> pb")
                .select(F.greatest("pa", "pb").alias("a"), F.least("pa", "pb").alias("b")).distinct())
        left = materialize(ends, f"{work}/edges-{n + 1}")
    if not steps:
        return left.toDF("node", "component")
    roots = steps[0].toDF("node", "root")
    for step in steps[1:]:
        roots = (roots.join(step.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    roots = materialize(roots, f"{work}/roots")
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(least, "root").select("node", "component")
