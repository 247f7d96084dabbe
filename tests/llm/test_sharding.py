"""Shares, movement between trees and slots of the storage shards."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidemark.llm.sharding import Shard, add_region, even_tree, number_slots, shard_of, write_shards
from tidemark.session import run_folder

TREE = even_tree(regions=3, racks=2, shards=2)


def placed(spark, *trees, n=30_000):
    return spark.range(n).select(*[shard_of(F.col("id"), t) for t in trees]).collect()


def test_shares_follow_the_weights(spark):
    tree = [replace(s, weight=float(1 + s.number % 3)) for s in TREE] + [Shard(99, "region0", "rack0", 0.0)]
    got = Counter(r[0] for r in placed(spark, tree))
    total = sum(s.weight for s in tree)
    assert set(got) == {s.number for s in TREE}
    for s in tree[:-1]:
        assert got[s.number] == pytest.approx(30_000 * s.weight / total, rel=0.1)


def test_a_new_region_takes_rows_only_into_itself(spark):
    moved = [(a, b) for a, b in placed(spark, TREE, add_region(TREE)) if a != b]
    assert {b for _, b in moved} == {12} and {a for a, _ in moved} == set(range(12))
    assert len(moved) == pytest.approx(30_000 / 13, rel=0.1)


def test_more_weight_moves_rows_only_within_or_into_its_subtree(spark):
    grown = [replace(s, weight=3.0) if s.number == 5 else s for s in TREE]
    at = {s.number: (s.region, s.rack) for s in TREE}
    for old, new in placed(spark, TREE, grown):
        if old != new:
            assert at[new][0] == at[5][0]  # only the heavier region takes rows
            if at[old][0] == at[5][0]:
                assert at[new] == at[5]  # within it, only the heavier rack
                if at[old] == at[5]:
                    assert new == 5  # within that, only the heavier shard


def test_slots_are_gapless_with_nulls_repeats_and_clashing_names(spark):
    rows = [(i % 700 if i % 9 else None, f"t{i}") for i in range(3000)] + [(1, "same")] * 1500
    df = spark.createDataFrame(rows, "shard long, slot string").repartition(7)
    got = number_slots(df, shard_of(F.col("shard"), TREE), run_folder(spark, "slots")).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        shards[r["row"]["shard"]].add(r["shard"])
    assert Counter((r["row"]["shard"], r["row"]["slot"]) for r in got) == Counter(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())  # equal keys share a shard


def test_no_rows_and_no_weight(spark):
    empty = spark.createDataFrame([], "id long")
    assert number_slots(empty, shard_of(F.col("id"), TREE), run_folder(spark, "slots")).count() == 0
    with pytest.raises(ValueError):
        shard_of(F.col("id"), [replace(s, weight=0.0) for s in TREE])


def test_written_shards_hold_their_rows(spark):
    folder = run_folder(spark, "shards") + "/docs"
    docs = spark.range(500).select("id", F.col("id").cast("string").alias("text"))
    write_shards(docs, shard_of(F.col("id"), TREE), folder)
    back = spark.read.parquet(folder)
    assert back.where(F.col("_shard") == shard_of(F.col("id"), TREE)).count() == 500
