"""File loads and service writes in time order, against a sequential Python version."""

import datetime as dt
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import brute
import brute_changes as BC
import mysql_text
from compare import assert_same, spark_rows
from tidemark.operators.change_log import VALUES, request_ops
from tidemark.plans import jobs
from tidemark.session import run_folder
from tidemark.sources import tables as T

BUCKET = "inbound-customers"
SEED_IDS = (1, 2, 3, 4)


def sequential(path, origin=None):
    """The final table; with a dict ``origin``, also what last set each (id, column position)."""
    arrivals = brute.table(f"{path}/file_arrivals.parquet")
    lines = brute.table(f"{path}/landed_lines.parquet")
    stored = brute.table(f"{path}/customer_details.parquet")
    reqs = brute.table(f"{path}/change_requests.parquet")
    seeds = sorted(brute.table(f"{path}/seed_rows.parquet"), key=lambda s: s["customer_id"])
    first = {}
    for a in arrivals:
        if a["bucket"] == BUCKET:
            f = first.get(a["event_id"])
            if f is None or a["delivered_at"] < f["delivered_at"]:
                first[a["event_id"]] = a
    by_obj = {}
    for r in lines:
        by_obj.setdefault((r["file_name"], r["generation"]), {})[r["line_no"]] = r["value"]
    loaded, events = set(), []
    for n in sorted(first.values(), key=lambda a: (a["delivered_at"], a["event_id"])):
        obj = (n["name"], n["generation"])
        last = n["name"].split("/")[-1]
        if last.startswith("_") or last.startswith(".") or obj in loaded or obj not in by_obj:
            continue
        loaded.add(obj)
        events.append(((n["delivered_at"], 0, n["event_id"], 0), ("load", obj)))
    for r in BC.distinct(reqs):
        events.append(((r["received_at"], 1, "", r["seq"]), ("req", r)))
    t = BC.table_of(stored)
    held = max(t, default=0)
    out = {}
    for _, (what, item) in sorted(events, key=lambda e: e[0]):
        if what == "req":
            before = dict(t)
            held = BC.step(t, held, item, seeds, out)
            if origin is not None:
                note_request(origin, before, t, item, out, len(seeds))
            continue
        pre = [brute.pre_reason(v) for _, v in sorted(by_obj[item].items())]
        per_id = {}
        for reason, row in pre:
            if reason is None:
                per_id[row[0]] = per_id.get(row[0], 0) + 1
        for line_no, (reason, row) in zip(sorted(by_obj[item]), pre):
            if reason is None and per_id[row[0]] == 1 and row[0] not in t:
                t[row[0]] = row[1:]
                held = max(held, row[0])
                if origin is not None:
                    origin.update({(row[0], i): ("file", *item, line_no, None) for i in range(4)})
    return BC.as_rows(t)


def note_request(origin, before, after, request, out, n_seeds):
    """Record in ``origin`` the columns that one request set."""
    outcome, cid, _ = out[request["seq"]]
    made = ("request", None, None, None, request["seq"])
    if outcome == "seeded":
        new = sorted(set(after) - set(before))
        written = new + [i for i in SEED_IDS if i in before]
        assert len(written) == n_seeds
        origin.update({(i, c): made for i in written for c in range(4)})
    elif outcome in ("inserted", "replaced"):
        origin.update({(cid, c): made for c in range(4)})
    elif outcome == "patched":
        present = BC.decode(request["body"])[4]
        origin.update({(cid, c): made for c, k in enumerate(BC.VALUES) if k in present})


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_loads_and_saves_in_time_order(spark, data_root, name):
    path = f"{data_root}/{name}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    assert_same(spark_rows(jobs.loads_and_saves_in_time_order(spark, path)), sequential(path))


def test_trace_and_sync_script_equal_the_sequential_version(spark, data_root):
    path = f"{data_root}/odd"
    stored = brute.table(f"{path}/customer_details.parquet")
    origin = {}
    final = sequential(path, origin)
    names = ["customer_name", "reg_email", "reg_mob", "reg_status"]
    want = [(r[0], n, None if r[i + 1] is None else str(r[i + 1]), *origin.get((r[0], i), ("stored", None, None, None, None)))
            for r in final for i, n in enumerate(names)]
    assert {w[3] for w in want} == {"stored", "file", "request"}
    assert_same(spark_rows(jobs.trace_stored_values(spark, path)), want)

    table = BC.table_of(stored)
    for _, _, statement in spark_rows(jobs.mysql_sync_script(spark, path)):
        mysql_text.run(statement, table)
    assert_same(BC.as_rows(table), final)


def size_of(folder):
    return sum(f.stat().st_size for f in Path(folder).rglob("*.parquet"))


def long_text(n):
    """Made-up text that does not compress well."""
    return random.Random(n).randbytes(2000).hex()


def test_loading_writes_no_raw_lines(spark):
    lines = spark.createDataFrame([("f", 1, n, f'{{"customerId": {n}, "customerName": "a", "regEmail": "e", "regMob": "m", '
                                               f'"regStatus": 1, "note": "{long_text(n)}"}}') for n in range(100)],
                                  "file_name string, generation bigint, line_no int, value string")
    loading = spark.createDataFrame([("f", 1, dt.datetime(2026, 1, 1), "n1")],
                                    "file_name string, generation bigint, first_delivered_at timestamp, event_id string")
    work = run_folder(spark, "load-lines")
    assert jobs._load_ops(loading, lines, work).where("reason is null").count() == 100
    assert size_of(work) < 100 * 2000


def test_requests_are_decoded_once(spark, sf01, monkeypatch):
    calls = spark.sparkContext.accumulator(0)

    def seen(x):
        calls.add(1)
        return x

    monkeypatch.setattr(jobs.C, "request_ops", lambda *a: request_ops(*a).withColumn("x", F.udf(seen, "bigint")("x")))
    jobs.trace_stored_values(spark, sf01)
    assert 0 < calls.value <= request_ops(T.change_requests(spark, sf01), T.seed_rows(spark, sf01)).count()
