"""Id lookups as of their arrival agree with a replay of exactly the requests received by then."""

import bisect
import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
import brute_changes as BC
from compare import assert_same, spark_rows
from tidemark.plans import jobs

BY_ID = "/getById/{id}"
ITEM = "/customerDetailses/{id}"


def as_of_answers(lookups, requests, stored, seeds):
    """Per id lookup: replay the requests received by its time, in seq order, and look it up."""
    arrived = sorted(requests, key=lambda r: r["received_at"])
    times = [r["received_at"] for r in arrived]
    states = {}
    out = []
    for q in lookups:
        if q["route"] != BY_ID:
            continue
        x = brute.strict_int(q["arg"])
        if x is None:
            out.append((q["request_id"], False, False, None, None, None, None, None))
            continue
        n = bisect.bisect_right(times, q["requested_at"])
        if n not in states:
            states[n] = BC.replay(arrived[:n], stored, seeds)[0]
        row = states[n].get(x)
        if row is None:
            out.append((q["request_id"], True, False, None, None, None, None, None))
        else:
            out.append((q["request_id"], True, True, x, *row))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_lookup_as_of_request_time(spark, data_root, name):
    path = f"{data_root}/{name}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    want = as_of_answers(brute.table(f"{path}/lookup_requests.parquet"),
                         brute.table(f"{path}/change_requests.parquet"),
                         brute.table(f"{path}/customer_details.parquet"), brute.table(f"{path}/seed_rows.parquet"))
    assert_same(spark_rows(jobs.lookup_as_of_request_time(spark, path)), want)


def _write(folder, name, rows, like):
    schema = pq.read_schema(like)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema.remove_metadata()), f"{folder}/{name}.parquet")


def test_generated_ids_follow_late_arrivals(spark, data_root, tmp_path):
    """Made-up requests: late inserts shift the ids that later inserts received, deletes and
    patches name generated ids, and lookups ask for ids before and after each arrival."""
    like = f"{data_root}/sf0.01"
    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)

    def at(minutes):
        return t0 + timedelta(minutes=minutes)

    def body(**fields):
        return json.dumps(fields)

    stored = [
        {"customer_id": 1, "customer_name": "Ann", "reg_email": "a@x.test", "reg_mob": "+1", "reg_status": 1},
        {"customer_id": 2, "customer_name": "Bo", "reg_email": None, "reg_mob": "+2", "reg_status": 0},
        {"customer_id": 5, "customer_name": "Cy", "reg_email": "c@x.test", "reg_mob": None, "reg_status": 3},
    ]
    seeds = [{"customer_id": i, "customer_name": f"seed{i}", "reg_email": None, "reg_mob": None, "reg_status": i}
             for i in range(1, 5)]
    reqs = [
        # seq, received minute, method, route, path id, body
        (1, 1, "POST", "/insert", None, body(customerName="n1")),
        (2, 40, "POST", "/insert", None, body(customerName="late2")),      # arrives after seq 3..6
        (3, 3, "POST", "/insert", None, body(customerName="n3", regStatus=7)),
        (4, 4, "PATCH", ITEM, "7", body(regEmail="e4")),                   # id 7: seq 3 now, seq 2 later
        (5, 5, "DELETE", ITEM, "2", None),
        (6, 6, "PUT", ITEM, "2", body(customerName="put6")),                # 2 is gone: inserts
        (6, 6, "PUT", ITEM, "2", body(customerName="put6")),                # captured twice
        (7, 50, "DELETE", ITEM, "006", None),
        (8, 8, "POST", "/postCD", None, None),
        (9, 9, "POST", "/insert", None, body(customerId=8, customerName="to8")),
        (10, 10, "PATCH", ITEM, "abc", body(customerName="bad")),
        (11, 11, "PATCH", ITEM, "1", body(customerName=None)),
        (12, 60, "POST", "/insert", None, body(customerId=1, customerName="late12")),
        (13, 13, "POST", "/insert", None, body(customerName="x" * 300)),
    ]
    requests = [{"seq": s, "received_at": at(m), "method": me, "route": ro, "path_id": p, "body": b}
                for s, m, me, ro, p, b in reqs]
    lookups = []
    for i, (minute, arg) in enumerate([(m, a) for m in (0, 1, 3, 4, 5, 6, 8, 9, 11, 39, 40, 49, 50, 59, 60, 99)
                                       for a in ("1", "2", "5", "6", "7", "8", "9", "10", "11", "12", "13",
                                                 "0007", "abc", "-1", None)]):
        lookups.append({"request_id": i, "requested_at": at(minute), "route": BY_ID, "arg": arg})
    _write(tmp_path, "customer_details", stored, f"{like}/customer_details.parquet")
    _write(tmp_path, "seed_rows", seeds, f"{like}/seed_rows.parquet")
    _write(tmp_path, "change_requests", requests, f"{like}/change_requests.parquet")
    _write(tmp_path, "lookup_requests", lookups, f"{like}/lookup_requests.parquet")
    want = as_of_answers(lookups, requests, stored, seeds)
    assert any(r[2] and r[3] > 5 for r in want)
    assert_same(spark_rows(jobs.lookup_as_of_request_time(spark, str(tmp_path))), want)
