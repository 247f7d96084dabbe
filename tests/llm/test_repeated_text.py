"""Repeated text removal against a brute-force version that looks up every window."""

import string
from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm.repeated_text import SHARE, WINDOW, cut_out, remove_repeats, with_counted


def brute(texts):
    seen = Counter(t[i:i + WINDOW] for t in texts for i in range(len(t) - WINDOW + 1))
    out = []
    for t in texts:
        at = [i for i in range(len(t) - WINDOW + 1) if seen[t[i:i + WINDOW]] > 1]
        out.append((len(t), *cut_out(t, at, [i + WINDOW for i in at])))
    return out


def test_all_kinds_of_repeats(spark, tmp_path, rng):
    letters = list(string.ascii_lowercase + "  é")
    new = lambda n: "".join(rng.choice(letters, n))
    p, q = new(900), new(401)
    texts = [p, new(50) + p[100:700] + new(300), p[:399], q, "x" + q + "y", q[:-1], "ab" * 600, "a" * 400, "a" * 401, "",
             None, new(2000), new(30) + p[:450] + new(10) + p[440:] + new(5), new(500) + q[1:], "é" * 250, "b" + "é" * 250]
    copy = new(1500)
    texts += [copy, copy, copy[:700] + "!" + copy[701:], copy + new(9), new(9) + copy]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(0, p, "repeated row"), (None, new(450), None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, sum string")
    got = sorted(((r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(df, str(tmp_path)).collect()))
    assert got == sorted(brute([(r[1] or "").encode() for r in rows]))


def test_long_ids_beside_a_null(spark, tmp_path, rng):
    text, big = "".join(rng.choice(list("abcdef "), 900)), (1 << 53) + 1
    df = spark.createDataFrame([(big, text), (big + 1, text), (None, "x")], "doc_id bigint, text string")
    assert {(r.id, r.n_removed) for r in remove_repeats(df, str(tmp_path)).collect()} == {(big, 900), (big + 1, 900), (None, 0)}


def test_no_rows(spark, tmp_path):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path)).collect() == []


def test_rows_of_a_very_common_key_go_to_many_tasks(spark):
    rows = spark.range(20 * SHARE + 3).select("id", F.greatest("id", F.lit(20 * SHARE)).alias("core"))
    counts = rows.groupBy("core").count().where("count > 1")
    keep = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for k, v in zip(keep, ("-1", "false")):
            spark.conf.set(k, v)
        tasks = with_counted(rows, counts, ["core"], ["id"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 20 * SHARE + 1
    assert max(r["count"] for r in tasks) < 10 * SHARE
