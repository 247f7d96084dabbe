"""Jobs on a few hand-written rows, with the rows they must return. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from tidemark.operators import validation as V
from tidemark.operators.lookups import BY_ID_ROUTE, BY_MOBILE_ROUTE, phone_key
from tidemark.plans import jobs

ITEM = "/customerDetailses/{id}"
DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
STORED = [(1, "Ann", "a@x", "+1", 0), (2, "Bo", None, None, 1), (3, "Cy", "c@x", "+3", None), (4, "Di", "d@x", "+3", 1), (7, "Ed", "", "", 0)]


def request(seq, method, route, path_id=None, body=None):
    return (seq, DAY + dt.timedelta(seconds=seq), method, route, path_id, body)


TABLES = {
    "customer_details": ("customer_id long, customer_name string, reg_email string, reg_mob string, reg_status int", STORED),
    "seed_rows": ("customer_id long, customer_name string, reg_email string, reg_mob string, reg_status int", [(1, "Seed", "s", None, 1)]),
    "landed_lines": ("file_name string, generation long, line_no int, value string", [
        ("in/a", 1, 1, '{"customerId":"007","regStatus":-0}'), ("in/a", 1, 2, '{"customerId":3.0,"regStatus":" 1"}\r'),
        ("in/a", 1, 3, '{"customerId":2147483648,"regStatus":null}'), ("in/a", 1, 4, '{"customerId":1} x'), ("in/a", 1, 4, '{"customerId":1} x'),
        ("in/a", 2, 1, "same"), ("in/a", 2, 2, "same\r"), ("in/b", 1, 1, "﻿same"), ("in/b", 1, 2, "once"), ("in/_c", 1, 1, "once"), ("in/b", 1, 3, "\r")]),
    "lookup_requests": ("request_id long, requested_at timestamp, route string, arg string", [
        *[(i, DAY, BY_ID_ROUTE, a) for i, a in enumerate(["+001", " 1", "5", "1.0", None, "2147483648", "-1"])],
        *[(i + 10, DAY, BY_MOBILE_ROUTE, a) for i, a in enumerate(["+1", "+3", "", None, " +1"])],
        *[(i, DAY, BY_ID_ROUTE, "7") for i in range(100, 600)]]),
    "listing_requests": ("request_id long, requested_at timestamp, page int, size int, sort array<string>", [
        (1, DAY, None, None, []), (2, DAY, 9, 2, []), (3, DAY, 0, 0, []), (4, DAY, -1, 5, []), (5, DAY, 0, 1001, [])]),
    "change_requests": ("seq long, received_at timestamp, method string, route string, path_id string, body string", [
        request(1, "DELETE", ITEM, "02"), request(2, "DELETE", ITEM, "99"), request(3, "DELETE", ITEM, "x"), request(3, "DELETE", ITEM, "x"),
        request(4, "POST", "/insert", None, '{"customerId":1,"customerName":"New","regMob":1.50}'),
        request(5, "PATCH", ITEM, "1", '{"regStatus":null,"regEmail":"p"}'), request(6, "POST", "/insert", None, '{"customerId":50,"regStatus":"9"}'),
        request(7, "POST", "/insert", None, '{"customerId":2.5}'), request(8, "PATCH", ITEM, "2", '{"customerName":"gone"}'),
        request(9, "DELETE", ITEM, "3"), request(10, "PUT", ITEM, "3", '{"customerName":"Back","customerId":8}')]),
    "file_arrivals": ("event_id string, bucket string, name string, generation long, size_bytes long, content_type string, "
                      "time_created timestamp, delivered_at timestamp", [
                          (f"e{i}", "b", "n", 1, 1, None, DAY, DAY + dt.timedelta(seconds=s)) for i, s in [(1, 1), (2, 2), (3, 90), (1, 500), (2, 2)]]),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


NONE = (None,) * 5
WANTED = {
    jobs.scan_table: STORED,
    jobs.cast_ints: [("in/a", 1, 1, "007", 7, True, "-0", 0, True), ("in/a", 1, 2, "3.0", None, False, " 1", None, False),
                     ("in/a", 1, 3, "2147483648", None, False, None, None, False)],
    jobs.repeated_landed_records: [("same", 3, 2, "in/a")],
    jobs.find_by_id: [(0, True, True, *STORED[0]), (1, False, False, *NONE), (2, True, False, *NONE), (3, False, False, *NONE),
                      (4, False, False, *NONE), (5, False, False, *NONE), (6, True, False, *NONE),
                      *[(i, True, True, *STORED[4]) for i in range(100, 600)]],
    jobs.find_by_mobile: [(10, "found", 1, *STORED[0]), (11, "ambiguous", 2, *NONE), (12, "found", 1, *STORED[4]),
                          (13, "found", 1, *STORED[1]), (14, "not_found", 0, *NONE)],
    jobs.phone_lookup_normalised: [(10, "found", 1, *STORED[0]), (11, "ambiguous", 2, *NONE), (12, "found", 1, *STORED[4]),
                                   (13, "found", 1, *STORED[1]), (14, "found", 1, *STORED[0])],
    jobs.approx_hot_lookup_args: [(BY_ID_ROUTE, "7", 500, 500 / 507), *[(BY_MOBILE_ROUTE, a, 1, 0.2) for a in ("+1", "+3", "", None, " +1")]],
    jobs.count_rows: [(1, 0, 20, True, 5, 1), (2, 9, 2, True, 5, 3), (3, 0, 0, False, 5, None), (4, -1, 5, False, 5, None), (5, 0, 1001, False, 5, None)],
    jobs.delete_rows: [STORED[0], STORED[3], STORED[4]],
    jobs.decode_records: [
        (4, True, 1, "New", None, "1.50", None, ["customerId", "customerName", "regMob"]), (5, True, None, None, "p", None, None, ["regEmail", "regStatus"]),
        (6, True, 50, None, None, None, 9, ["customerId", "regStatus"]), (7, False, None, None, None, None, None, None),
        (8, True, None, "gone", None, None, None, ["customerName"]), (10, True, 8, "Back", None, None, None, ["customerId", "customerName"])],
    # Per id the last full write decides; a patch of an id that is deleted by then changes nothing.
    jobs.apply_change_batch: [(1, "New", "p", "1.50", None), (3, "Back", None, None, None), STORED[3], STORED[4], (8, None, None, None, 9)],
    jobs.arrival_delay_quantiles: [(DAY.date(), 3, 2.0, 90.0, 90.0)],
}


@pytest.mark.parametrize("job", WANTED, ids=lambda j: j.__name__)
def test_returns_the_written_rows(spark, tables, job):
    assert_same(spark_rows(job(spark, tables)), WANTED[job])


def test_phone_keys(spark):
    typed = ["+1 555\u00a0123\u20114567", "++1-555-123\t4567", "1555\u30001234567", "0555 123-4567", "+", " - ", "", None, "1+2"]
    rows = spark.createDataFrame(list(enumerate(typed)), "n int, p string").select("n", phone_key(F.col("p"))).collect()
    assert [r[1] for r in sorted(rows)] == ["15551234567"] * 3 + ["05551234567", "", "", "", None, "1+2"]


def test_a_hot_id_is_split_over_tasks(spark):
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in small}
    record = F.format_string('{"customerId":%d,"customerName":"n%d","regMob":"m","regEmail":"e","regStatus":1}',
                             F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id")), F.col("id"))
    lines = spark.range(0, 30_000, 1, 8).select(F.lit("f").alias("file_name"), F.lit(1).cast("long").alias("generation"),
                                                F.col("id").cast("int").alias("line_no"), record.alias("value"))
    stored = spark.createDataFrame([(8,)], "customer_id long")
    try:
        checked = V.with_reasons(V.check_lines(lines), stored)
        for k, v in small.items():
            spark.conf.set(k, v)
        reasons = checked.groupBy("reason").agg(F.count("*"), F.max("value"))
        assert {r[0]: r[1] for r in reasons.collect()} == {None: 19_998, "duplicate_key": 10_002}
        assert "skew=true" in reasons._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
