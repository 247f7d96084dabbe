"""Operators on small hand-built rows, including odd ones."""

from pyspark.sql import functions as F

from tidemark.operators import change_log
from tidemark.operators import lookups as L
from tidemark.operators import quality as Q
from tidemark.operators import validation as V
from tidemark.operators.ranking import global_positions, running_aggregates
from tidemark.session import run_folder

LINE_SCHEMA = "file_name string, generation bigint, line_no int, value string"
CUSTOMER_SCHEMA = "customer_id bigint, customer_name string, reg_email string, reg_mob string, reg_status int"


def ok_line(cid, name="A", extra=""):
    return f'{{"customerId": {cid}, "customerName": "{name}", "regEmail": "a@x", "regMob": "+1", "regStatus": 1{extra}}}'


def reasons_of(spark, values, stored_ids=()):
    lines = spark.createDataFrame([("f.jsonl", 1, i + 1, v) for i, v in enumerate(values)], LINE_SCHEMA)
    stored = spark.createDataFrame([(i, None, None, None, None) for i in stored_ids], CUSTOMER_SCHEMA)
    out = V.with_reasons(V.check_lines(lines), stored).select("line_no", "reason").collect()
    return [r["reason"] for r in sorted(out, key=lambda r: r["line_no"])]


def test_each_load_rule(spark):
    # Made-up lines for the test, most of them deliberately malformed.
    long_name = "x" * 256
    values = [
        "",                                            # blank line
        "{broken",                                     # broken JSON
        ok_line(101) + ok_line(102),                   # two glued objects
        "[1, 2]",                                      # array
        "null",                                        # top-level null
        ok_line(103).replace('"regMob": "+1"', '"regMob": null'),
        ok_line(104).replace(', "regStatus": 1', ""),  # missing key
        ok_line("3.0"),
        ok_line('" 7"'),
        ok_line(2147483648),
        ok_line(105).replace('"regStatus": 1', '"regStatus": "yes"'),
        ok_line(106, name=long_name),
        ok_line(7),                                    # stored id
        ok_line(200), ok_line(200),                    # repeated in the load
        ok_line('"0108"'),                             # quoted with zeros: loads as 108
        ok_line('"+109"'),
        ok_line(110, extra=', "extra": {"a": 1}'),
        '  ' + ok_line(111) + '  \r',                  # surrounding blanks and CR
        "﻿" + ok_line(112),                       # byte-order mark
        ok_line(113).replace('"customerName": "A"', '"customerName": 5'),
        "{'customerId': 114}",                         # single quotes
    ]
    assert reasons_of(spark, values, stored_ids=[7]) == [
        "malformed_json", "malformed_json", "malformed_json", "malformed_json", "malformed_json",
        "missing_field", "missing_field", "bad_int", "bad_int", "bad_int", "bad_int", "too_long",
        "duplicate_key", "duplicate_key", "duplicate_key", None, None, None, None, None, None, "malformed_json",
    ]


def test_ordered_file_reasons(spark):
    rows = [("a", 1, 1, ok_line(1)), ("a", 1, 2, ok_line(1)),     # repeated in file a: both refused
            ("b", 1, 1, ok_line(1)),                               # b adds 1
            ("c", 1, 1, ok_line(1)), ("c", 1, 2, ok_line(2)),     # 1 already added; 2 is new
            ("d", 1, 1, ok_line(3))]                               # 3 is stored
    lines = spark.createDataFrame(rows, LINE_SCHEMA).withColumn("_ford", F.col("file_name"))
    stored = spark.createDataFrame([(3,)], "customer_id bigint")
    out = V.ordered_file_reasons(V.check_lines(lines), "_ford", stored)
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in out.collect()}
    assert got == {("a", 1): "duplicate_key", ("a", 2): "duplicate_key", ("b", 1): None,
                   ("c", 1): "duplicate_key", ("c", 2): None, ("d", 1): "duplicate_key"}


def test_identity_groups_long_chain(spark):
    # Made-up customers: neighbours in a chain of 64 share a phone, written with different spacing.
    rows = [(i, None, None, f"+1 555 {i // 2:04d}" if i % 2 == 0 else f"1555{(i - 1) // 2:04d}", None)
            for i in range(1, 65)]
    rows = [(i, None, f" Person{(i + 1) // 2}@X.example " if i % 2 == 1 else f"person{(i + 1) // 2}@x.example",
             r[3], None) for i, r in enumerate(rows, start=1)]
    rows.append((1000, None, "", "", None))  # empty keys link nothing
    table = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    got = {r["customer_id"]: (r["group_id"], r["group_size"])
           for r in Q.identity_groups(table, run_folder(spark, "chain")).collect()}
    assert got[1000] == (1000, 1)
    assert {v for k, v in got.items() if k != 1000} == {(1, 64)}


def test_running_aggregates_match_prefix(spark):
    data = [(i, (i * 37) % 11 - 5) for i in range(1, 400)]
    df = spark.createDataFrame(data, "o bigint, v int")
    out = running_aggregates(df, ["o"], {"s": ("sum", "v"), "m": ("max", "v")}, run_folder(spark, "run") + "/r",
                             partitions=7)
    got = {r["o"]: (r["s"], r["m"]) for r in out.collect()}
    s, m = 0, None
    for o, v in data:
        s += v
        m = v if m is None else max(m, v)
        assert got[o] == (s, m)


def test_global_positions_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(500)], "k int, u int")
    a = global_positions(df.repartition(3), [F.col("k"), F.col("u")], run_folder(spark, "pos") + "/a", partitions=5)
    b = global_positions(df.repartition(11), [F.col("k"), F.col("u")], run_folder(spark, "pos") + "/b", partitions=2)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    assert sorted(r["pos"] for r in a.collect()) == list(range(1, 501))


def test_segmented_scan_with_a_hot_key(spark):
    from tidemark.operators.ranking import segmented_scan
    # Key 1 holds most rows, so it spans several slices; other keys are small.
    rows = [(1 if i % 10 else i % 7 + 2, i, (i * 13) % 17) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    out = segmented_scan(df, "k", "o", run_folder(spark, "seg") + "/s", {"m": F.col("v")}, {"nxt": "o"},
                         partitions=7)
    got = {(r["k"], r["o"]): (r["_n"], r["m"], r["nxt"]) for r in out.collect()}
    per = {}
    for k, o, v in rows:
        per.setdefault(k, []).append((o, v))
    for k, items in per.items():
        items.sort()
        m = None
        for i, (o, v) in enumerate(items):
            m = v if m is None else max(m, v)
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            assert got[(k, o)] == (i + 1, m, nxt)


def test_sort_order_key_normalises_terms(spark):
    cases = [
        (None, ""),
        ([], ""),
        (["customerName"], "customer_name asc"),
        (["customerName,DESC"], "customer_name desc"),
        ([" regMob , desc "], "reg_mob desc"),
        (["regStatus,sideways"], "reg_status asc"),
        (["nickname,desc", "regEmail,desc"], "reg_email desc"),
        (["customerName,desc", "regStatus", "customerName,asc"], "customer_name desc,reg_status asc"),
        (["customerId,desc,extra"], "customer_id desc"),
        (["CustomerName"], ""),
    ]
    df = spark.createDataFrame([(i, terms) for i, (terms, _) in enumerate(cases)], "i int, sort array<string>")
    got = {r["i"]: r["k"] for r in df.select("i", L.sort_order_key(F.col("sort")).alias("k")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
    assert L.parse_order_key("customer_name desc,reg_status asc") == (("customer_name", "desc"),
                                                                       ("reg_status", "asc"))
    assert L.parse_order_key("") == ()


def test_seeding_more_rows_than_a_handful(spark, tmp_path):
    schema = "customer_id bigint, customer_name string, reg_email string, reg_mob string, reg_status int"
    stored = spark.createDataFrame([(2, "old", None, None, 0), (50, "other", None, None, 1)], schema)
    seeds = spark.createDataFrame([(i, f"seed {i}", None, None, 0) for i in range(1, 10)], schema)
    table, _ = change_log.replay(change_log.seed_ops(seeds), stored, str(tmp_path))
    made = {r.customer_id: r.customer_name for r in table.collect()}
    assert made == {2: "seed 2", 50: "other", **{51 + k: f"seed {i}" for k, i in enumerate([1, *range(3, 10)])}}


def test_saves_that_keep_ids_are_decoded_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def seen(x):
        calls.add(1)
        return x

    table = spark.createDataFrame([(1, "a", None, None, 0)], CUSTOMER_SCHEMA)
    ops = spark.range(20).select(
        F.col("id").alias("_ord"), F.udf(seen, "bigint")(F.when(F.col("id") % 2 == 0, F.col("id") + 1)).alias("x"),
        F.lit(None).cast("string").alias("reason"), F.lit("n").alias("customer_name"), F.lit("e").alias("reg_email"),
        F.lit("m").alias("reg_mob"), F.lit(1).alias("reg_status"), *[F.lit(True).alias(f"set_{c}") for c in change_log.VALUES])
    saved = change_log.keep_ids_upsert(ops, table, run_folder(spark, "keep")).collect()
    assert sorted(r["customer_id"] for r in saved) == [*range(1, 20, 2), *range(20, 30)]
    assert calls.value == 20
