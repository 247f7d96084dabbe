"""The checking and loading jobs agree with a line-by-line Python version of the load rules."""

import os

import pytest

import brute
from compare import assert_same, spark_rows
from tidemark.plans import jobs


def _dirs(data_root):
    out = [f"{data_root}/sf0.01"]
    if os.path.isdir(f"{data_root}/odd"):
        out.append(f"{data_root}/odd")
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    lines = brute.table(f"{path}/landed_lines.parquet")
    stored = brute.table(f"{path}/customer_details.parquet")
    return path, lines, stored, brute.reasons(lines, {r["customer_id"] for r in stored})


def test_validate_records(spark, tables):
    path, _, _, want = tables
    got = spark_rows(jobs.validate_records(spark, path))
    assert_same(got, [(*k, r) for k, (r, _) in want.items()])


def test_bind_columns(spark, tables):
    path, lines, _, _ = tables
    want = []
    for r in brute.current_lines(lines):
        reason, row = brute.pre_reason(r["value"])
        if reason is None:
            want.append((r["file_name"], r["generation"], r["line_no"], *row))
    assert_same(spark_rows(jobs.bind_columns(spark, path)), want)


def test_import_jsonl(spark, tables):
    path, _, stored, want = tables
    rows = [(s["customer_id"], s["customer_name"], s["reg_email"], s["reg_mob"], s["reg_status"]) for s in stored]
    rows += [row for reason, row in want.values() if reason is None]
    assert_same(spark_rows(jobs.import_jsonl(spark, path)), rows)


def test_quarantine_replay(spark, tables):
    path, lines, stored, want = tables
    text = {(r["file_name"], r["generation"], r["line_no"]): r["value"] for r in lines}
    fixes = {}
    for f in sorted(brute.table(f"{path}/line_fixes.parquet"), key=lambda f: f["fix_id"]):
        fixes[(f["file_name"], f["generation"], f["line_no"])] = f["value"]
    rows = [(s["customer_id"], s["customer_name"], s["reg_email"], s["reg_mob"], s["reg_status"]) for s in stored]
    rows += [row for reason, row in want.values() if reason is None]
    again = [{"file_name": "one load", "generation": 0, "line_no": i, "value": fixes.get(k, text[k])}
             for i, k in enumerate(k for k, (reason, _) in want.items() if reason is not None)]
    added = [row for reason, row in brute.reasons(again, {r[0] for r in rows}).values() if reason is None]
    assert added
    assert_same(spark_rows(jobs.quarantine_replay(spark, path)), rows + added)


def test_insert_rows_equals_import(spark, tables):
    path = tables[0]
    assert_same(spark_rows(jobs.insert_rows(spark, path)), spark_rows(jobs.import_jsonl(spark, path)))


def test_reimport_adds_nothing(spark, tables):
    path = tables[0]
    assert_same(spark_rows(jobs.reimport_is_idempotent(spark, path)), spark_rows(jobs.import_jsonl(spark, path)))


def test_parse_json_lines(spark, tables):
    path, lines, _, _ = tables
    seen = {}
    for r in lines:
        seen[(r["file_name"], r["generation"], r["line_no"])] = r["value"]
    want = []
    for k, v in seen.items():
        obj = brute.parse_object(v)
        vals = [brute.as_text(obj.get(key)) if obj is not None else None for key in brute.KEYS]
        want.append((*k, obj is not None, *vals))
    assert_same(spark_rows(jobs.parse_json_lines(spark, path)), want)
