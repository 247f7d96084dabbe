"""Records of deleted customers are found, and only files that hold one are written anew."""

from pathlib import Path

import brute
import brute_changes as BC
from compare import assert_same, spark_rows
from tidemark.plans import jobs
from tidemark.session import run_folder
from tidemark.sources.file_sets import read_files, without_records


def test_found_records_equal_the_sequential_version(spark, data_root):
    path = f"{data_root}/odd"
    reqs, lines, old, stored, seeds = (brute.table(f"{path}/{t}.parquet") for t in (
        "change_requests", "landed_lines", "legacy_details", "customer_details", "seed_rows"))
    _, out = BC.replay(reqs, stored, seeds)
    gone = {i for o, i, _ in out.values() if o == "deleted"}
    want = {("legacy_details", r["customer_id"], None, None, None, None) for r in old if r["customer_id"] in gone}
    for r in lines:
        text = r["value"].removesuffix("\r").removeprefix("﻿")
        obj = brute.parse_object(text)
        i = brute.strict_int(brute.as_text(obj.get("customerId"))) if obj is not None else None
        if i in gone:
            want.add(("landed_lines", i, r["file_name"], r["generation"], r["line_no"], None))
    want |= {("change_requests", out[r["seq"]][1], None, None, None, r["seq"]) for r in reqs
             if r["body"] is not None and out[r["seq"]][1] in gone}
    assert len({w[0] for w in want}) == 3
    assert_same(spark_rows(jobs.erase_deleted_customers(spark, path)), list(want))


def test_other_files_stay_byte_for_byte(spark):
    work = run_folder(spark, "files") + "/with blank"
    for part in range(4):
        spark.createDataFrame([(part * 10 + i if i else None, f"p{part}") for i in range(5)] * 2, "k long, v string") \
            .coalesce(1).write.mode("append").parquet(f"{work}/table")
    before = {p: p.read_bytes() for p in Path(work.removeprefix("file:")).rglob("*.parquet")}
    table = spark.read.parquet(f"{work}/table")
    left = without_records(table, spark.createDataFrame([(11,), (13,), (99,), (None,)], "k long"), ["k"], f"{work}/new")
    want = [tuple(r) for r in table.collect() if r["k"] not in (11, 13)]
    assert_same(spark_rows(left), want)
    assert_same(spark_rows(read_files(spark, f"{work}/new", table)), want)
    assert {p: p.read_bytes() for p in before} == before
    assert len(set(left.inputFiles()) & set(table.inputFiles())) == 3

    same = without_records(table, spark.createDataFrame([], "k long"), ["k"], f"{work}/same")
    assert sorted(same.inputFiles()) == sorted(table.inputFiles())
    none = without_records(left, table.select("k").distinct(), ["k"], f"{work}/none")
    assert_same(spark_rows(none), [r for r in want if r[0] is None])
