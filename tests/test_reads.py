"""Sorting, paging and the table audit against plain-Python versions."""

import os

import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_same, spark_rows
from tidemark.operators import lookups as L
from tidemark.plans import jobs
from tidemark.session import run_folder

COLS = ["customer_id", "customer_name", "reg_email", "reg_mob", "reg_status"]
JSON = {"customerId": "customer_id", "customerName": "customer_name", "regEmail": "reg_email",
        "regMob": "reg_mob", "regStatus": "reg_status"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    return path, brute.table(f"{path}/customer_details.parquet")


class Desc:
    """Wraps a value so that it sorts in reverse."""

    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return other.v < self.v

    def __eq__(self, other):
        return self.v == other.v


def order_key(terms):
    def key(r):
        out = []
        for col, d in terms:
            v = r[col]
            # Nulls lowest: first ascending, last descending.
            k = (0, 0) if v is None else (1, v)
            out.append(Desc(k) if d == "desc" else k)
        out.append(r["customer_id"])
        return out
    return key


def test_sort_rows(spark, tables):
    path, rows = tables
    ordered = sorted(rows, key=order_key([("customer_name", "desc"), ("reg_status", "asc")]))
    want = [(i, *[r[c] for c in COLS]) for i, r in enumerate(ordered, start=1)]
    assert_same(spark_rows(jobs.sort_rows(spark, path)), want)


def parse_terms(sort):
    terms, seen = [], set()
    for t in sort or []:
        parts = t.split(",")
        col = JSON.get(parts[0].strip())
        if col is None or col in seen:
            continue
        d = parts[1].strip().lower() if len(parts) > 1 else "asc"
        seen.add(col)
        terms.append((col, "desc" if d == "desc" else "asc"))
    return terms


def test_page_rows(spark, tables):
    path, rows = tables
    want = []
    for q in brute.table(f"{path}/listing_requests.parquet"):
        page = 0 if q["page"] is None else q["page"]
        size = 20 if q["size"] is None else q["size"]
        if size < 1 or size > 1000 or page < 0:
            continue
        ordered = sorted(rows, key=order_key(parse_terms(q["sort"])))
        for i, r in enumerate(ordered[page * size:page * size + size]):
            want.append((q["request_id"], i, *[r[c] for c in COLS]))
    assert_same(spark_rows(jobs.page_rows(spark, path)), want)


def test_audit_stored_rows(spark, tables):
    path, rows = tables
    phones = {}
    for r in rows:
        if r["reg_mob"] is not None:
            phones[r["reg_mob"]] = phones.get(r["reg_mob"], 0) + 1
    want = []
    for r in rows:
        p = [n for n, c in (("null_name", "customer_name"), ("null_email", "reg_email"),
                            ("null_mobile", "reg_mob"), ("null_status", "reg_status")) if r[c] is None]
        p += [n for n, c in (("name_too_long", "customer_name"), ("email_too_long", "reg_email"),
                             ("mobile_too_long", "reg_mob")) if r[c] is not None and len(r[c]) > 255]
        if not -2**31 <= r["customer_id"] <= 2**31 - 1:
            p.append("id_over_32_bits")
        if r["reg_mob"] is not None and phones[r["reg_mob"]] > 1:
            p.append("shared_mobile")
        if p:
            want.append((r["customer_id"], p))
    assert_same(spark_rows(jobs.audit_stored_rows(spark, path)), want)


def test_pages_of_many_orders_read_the_table_a_few_times(spark):
    reads = spark.sparkContext.accumulator(0)

    def seen(x):
        reads.add(1)
        return x

    rows = [{"customer_id": i, "customer_name": None if i % 7 == 0 else f"n{i * 31 % 50}", "reg_email": f"e{i * 17 % 900}",
             "reg_mob": None if i % 2 else "+1", "reg_status": None if i % 11 == 0 else i % 3} for i in range(5000)]
    table = spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows],
                                  "customer_id bigint, customer_name string, reg_email string, reg_mob string, reg_status int")
    sorts = [["regStatus,desc"], ["regStatus", "customerName,desc"], ["regMob", "regEmail,desc"], ["customerId,desc", "regMob"],
             ["customerName"], ["regMob,desc", "customerId,desc"], ["regEmail"], ["customerName,desc", "regStatus"], []]
    asked = [(n, s, page, size) for n, (s, (page, size)) in enumerate(
        (s, p) for s in sorts for p in [(0, 20), (3, 700), (249, 20), (4, 1000), (250, 20)])]
    listing = spark.createDataFrame(asked, "request_id bigint, sort array<string>, page int, size int")
    counted = table.withColumn("customer_id", F.udf(seen, "bigint")("customer_id"))
    got = spark_rows(L.page_rows(listing, counted, len(rows), run_folder(spark, "pages")))
    want = []
    for n, s, page, size in asked:
        ordered = sorted(rows, key=order_key(parse_terms(s)))
        want += [(n, i, *[r[c] for c in COLS]) for i, r in enumerate(ordered[page * size:page * size + size])]
    assert_same(got, want)
    assert reads.value <= 4 * len(rows)
