"""Identity groups, legacy-table jobs, exports, reports and estimates against Python versions."""

import json
import os
import re

import pytest

import brute
from compare import assert_same, spark_rows
from tidemark.plans import jobs

COLS = ["customer_id", "customer_name", "reg_email", "reg_mob", "reg_status"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_root):
    p = f"{data_root}/{request.param}"
    if not os.path.isdir(p):
        pytest.skip(f"{p} absent")
    return p


def test_identity_groups(spark, path):
    rows = brute.table(f"{path}/customer_details.parquet")
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        keys = []
        if r["reg_mob"] is not None:
            d = re.sub(r"[^0-9]", "", r["reg_mob"])
            if d:
                keys.append("p" + d)
        if r["reg_email"] is not None:
            e = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", r["reg_email"]).lower()
            if e:
                keys.append("e" + e)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r["customer_id"])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r["customer_id"]
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    want = [(c, min(g), len(g)) for g in groups.values() for c in g]
    assert_same(spark_rows(jobs.customer_identity_groups(spark, path)), want)


def test_legacy_jobs(spark, path):
    cur = brute.table(f"{path}/customer_details.parquet")
    old = brute.table(f"{path}/legacy_details.parquet")
    evolved = [(r["customer_id"], r["customer_name"], r["reg_email"], r["reg_mob"], None) for r in old]
    assert_same(spark_rows(jobs.evolve_legacy_table(spark, path)), evolved)
    ids = {r["customer_id"] for r in cur}
    merged = [tuple(r[c] for c in COLS) for r in cur] + [e for e in evolved if e[0] not in ids]
    assert_same(spark_rows(jobs.merge_legacy_details(spark, path)), merged)
    by_id = {r["customer_id"]: r for r in cur}
    want = []
    for r in old:
        c = by_id.get(r["customer_id"])
        diff = [] if c is None else [k for k in ("customer_name", "reg_email", "reg_mob") if r[k] != c[k]]
        want.append((r["customer_id"], c is not None, diff))
    assert_same(spark_rows(jobs.reconcile_legacy_details(spark, path)), want)


def test_export_table_json_round_trips(spark, path):
    cur = brute.table(f"{path}/customer_details.parquet")
    got = spark_rows(jobs.export_table_json(spark, path))
    keys = {"customerId", "customerName", "regMob", "regEmail", "regStatus"}
    parsed = []
    for cid, text in got:
        obj = json.loads(text)
        assert set(obj) == keys and obj["customerId"] == cid
        parsed.append((obj["customerId"], obj["customerName"], obj["regEmail"], obj["regMob"], obj["regStatus"]))
    assert_same(parsed, [tuple(r[c] for c in COLS) for r in cur])


def test_saved_rows_json_round_trips(spark, path):
    saved = {r[0]: r for r in spark_rows(jobs.save_responses(spark, path))}
    got = spark_rows(jobs.export_saved_rows_json(spark, path))
    assert len(got) == len(saved)
    for seq, text in got:
        obj = json.loads(text)
        s = saved[seq]
        assert (obj["customerId"], obj["customerName"], obj["regEmail"], obj["regMob"], obj["regStatus"]) == \
            (s[1], s[3], s[4], s[5], s[6])


def _reasons(path):
    lines = brute.table(f"{path}/landed_lines.parquet")
    stored = brute.table(f"{path}/customer_details.parquet")
    return lines, brute.reasons(lines, {r["customer_id"] for r in stored})


def test_line_reports(spark, path):
    lines, reasons = _reasons(path)
    per = {}
    for (f, g, n), (r, _) in reasons.items():
        if r is not None:
            k = (f, g, r)
            c, first = per.get(k, (0, n))
            per[k] = (c + 1, min(first, n))
    assert_same(spark_rows(jobs.malformed_line_report(spark, path)), [(*k, c, m) for k, (c, m) in per.items()])
    names = ["malformed_json", "missing_field", "bad_int", "too_long", "duplicate_key"]
    audit = {}
    for (f, g, _), (r, _) in reasons.items():
        a = audit.setdefault((f, g), [0, 0, 0] + [0] * 5)
        a[0] += 1
        if r is None:
            a[1] += 1
        else:
            a[2] += 1
            a[3 + names.index(r)] += 1
    assert_same(spark_rows(jobs.load_audit(spark, path)), [(*k, *v) for k, v in audit.items()])
    raw = {(r["file_name"], r["generation"], r["line_no"]): r["value"] for r in lines}
    rej = [(*k, raw[k][:-1] if raw[k].endswith("\r") else raw[k], r) for k, (r, _) in reasons.items() if r]
    assert_same(spark_rows(jobs.import_jsonl_rejects(spark, path)), rej)
    bad = sorted(k + (r,) for k, (r, _) in reasons.items() if r)
    verdict = (not bad, len(bad), bad[0][0] if bad else None, bad[0][2] if bad else None, bad[0][3] if bad else None)
    assert_same(spark_rows(jobs.import_jsonl_strict(spark, path)), [verdict])


def test_json_values(spark, path):
    lines = brute.table(f"{path}/landed_lines.parquet")
    seen = {(r["file_name"], r["generation"], r["line_no"]): r["value"] for r in lines}
    want = []
    for k, v in seen.items():
        obj = brute.parse_object(v)
        if obj is not None:
            ks = sorted(obj)
            want.append((*k, ks, [brute.as_text(obj[x]) for x in ks]))
    assert_same(spark_rows(jobs.json_values_job(spark, path)), want)


def test_distinct_mobile_estimates(spark, path):
    rows = brute.table(f"{path}/customer_details.parquet")
    per = {}
    for r in rows:
        n, s = per.get(r["reg_status"], (0, set()))
        if r["reg_mob"] is not None:
            s.add(r["reg_mob"])
        per[r["reg_status"]] = (n + 1, s)
    got = {r[0]: (r[1], r[2]) for r in spark_rows(jobs.approx_distinct_mobiles(spark, path))}
    assert set(got) == set(per)
    for k, (n, s) in per.items():
        assert got[k][0] == n
        if len(s) <= 1000:
            assert got[k][1] == len(s)
        else:
            assert abs(got[k][1] - len(s)) <= 0.05 * len(s)


def test_sample_refused_lines(spark, path):
    lines, reasons = _reasons(path)
    raw = {(r["file_name"], r["generation"], r["line_no"]): r["value"] for r in lines}
    refused = {k: r for k, (r, _) in reasons.items() if r}
    for fraction in (0.01, 0.3):
        got = spark_rows(jobs.sample_refused_lines(spark, path, fraction=fraction, seed=7))
        again = spark_rows(jobs.sample_refused_lines(spark, path, fraction=fraction, seed=7))
        assert sorted(got) == sorted(again)
        n = len(refused)
        sd = (n * fraction * (1 - fraction)) ** 0.5
        assert abs(len(got) - n * fraction) <= 4 * sd + 1
        for f, g, no, reason, value in got:
            k = (f, g, no)
            assert refused[k] == reason
            assert value == (raw[k][:-1] if raw[k].endswith("\r") else raw[k])


def _bound(path):
    lines = brute.table(f"{path}/landed_lines.parquet")
    out = []
    for r in brute.current_lines(lines):
        reason, row = brute.pre_reason(r["value"])
        if reason is None:
            out.append((r["file_name"], r["generation"], r["line_no"], row))
    return out


def test_landed_id_overlap_and_conflicts(spark, path):
    bound = _bound(path)
    stored = {r["customer_id"] for r in brute.table(f"{path}/customer_details.parquet")}
    copies = {}
    for *_, row in bound:
        copies[row[0]] = copies.get(row[0], 0) + 1
    months = {}
    for f, g, n, row in bound:
        parts = f.split("/")
        m = "/".join(parts[1:3]) if parts[0] == "inbound" else parts[0]
        a = months.setdefault(m, [0, 0, 0])
        a[0] += 1
        a[1] += row[0] in stored
        a[2] += copies[row[0]] > 1
    assert_same(spark_rows(jobs.landed_id_overlap(spark, path)), [(m, *v) for m, v in months.items()])
    conflicts = [(f, g, n, row[0], row[0] in stored, copies[row[0]]) for f, g, n, row in bound
                 if row[0] in stored or copies[row[0]] > 1]
    assert_same(spark_rows(jobs.insert_conflicts(spark, path)), conflicts)


def test_distinct_ids_per_file(spark, path):
    lines = brute.table(f"{path}/landed_lines.parquet")
    per = {}
    for r in brute.current_lines(lines):
        n, ids = per.get((r["file_name"], r["generation"]), (0, set()))
        obj = brute.parse_object(r["value"])
        if obj is not None:
            cid = brute.strict_int(brute.as_text(obj.get("customerId")))
            if cid is not None:
                ids.add(cid)
        per[(r["file_name"], r["generation"])] = (n + 1, ids)
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark_rows(jobs.approx_distinct_ids_per_file(spark, path))}
    assert set(got) == set(per)
    for k, (n, ids) in per.items():
        assert got[k][0] == n
        if len(ids) <= 1000:
            assert got[k][1] == len(ids)
        else:
            assert abs(got[k][1] - len(ids)) <= 0.05 * len(ids)
