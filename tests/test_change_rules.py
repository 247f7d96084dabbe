"""The change-request jobs agree with a plain-Python replay and batch versions of the rules."""

import os

import pytest

import brute
import brute_changes as BC
from compare import assert_same, spark_rows
from tidemark.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    return (path, brute.table(f"{path}/change_requests.parquet"), brute.table(f"{path}/customer_details.parquet"),
            brute.table(f"{path}/seed_rows.parquet"))


def test_replay_change_log(spark, tables):
    path, reqs, stored, seeds = tables
    table, _ = BC.replay(reqs, stored, seeds)
    assert_same(spark_rows(jobs.replay_change_log(spark, path)), BC.as_rows(table))


def test_change_outcomes(spark, tables):
    path, reqs, stored, seeds = tables
    _, out = BC.replay(reqs, stored, seeds)
    got = [(r[0], r[3], r[4], r[5]) for r in spark_rows(jobs.change_outcomes(spark, path))]
    assert_same(got, [(s, o, i, why) for s, (o, i, why) in out.items()])


def test_save_rows(spark, tables):
    path, reqs, stored, _ = tables
    table, _ = BC.batch_saves(reqs, stored)
    assert_same(spark_rows(jobs.save_rows(spark, path)), BC.as_rows(table))


def test_save_responses(spark, tables):
    path, reqs, stored, _ = tables
    _, responses = BC.batch_saves(reqs, stored)
    assert_same(spark_rows(jobs.save_responses(spark, path)), responses)


def test_replace_rows(spark, tables):
    path, reqs, stored, _ = tables
    table, _ = BC.batch_saves(reqs, stored, method="PUT", route=BC.ITEM)
    assert_same(spark_rows(jobs.replace_rows(spark, path)), BC.as_rows(table))


def test_patch_rows(spark, tables):
    path, reqs, stored, _ = tables
    assert_same(spark_rows(jobs.patch_rows(spark, path)), BC.as_rows(BC.batch_patches(reqs, stored)))


def test_seed_table(spark, tables):
    path, _, stored, seeds = tables
    seed_req = [{"seq": 0, "method": "POST", "route": BC.SEED, "path_id": None, "body": None}]
    table, _ = BC.replay(seed_req, stored, seeds)
    assert_same(spark_rows(jobs.seed_table(spark, path)), BC.as_rows(table))


def test_generate_ids(spark, tables):
    path, reqs, stored, _ = tables
    ids = {r["customer_id"] for r in stored}
    nxt, want = max(ids, default=0), []
    for r in BC.distinct(reqs):
        if r["method"] == "POST" and r["route"] == BC.SAVE and r["body"] is not None:
            is_obj, ok, cid, _, _ = BC.decode(r["body"])
            if is_obj and ok and (cid is None or cid not in ids):
                nxt += 1
                want.append((r["seq"], nxt))
    assert_same(spark_rows(jobs.generate_ids(spark, path)), want)


def test_customer_versions(spark, tables):
    path, reqs, stored, seeds = tables
    assert_same(spark_rows(jobs.customer_versions(spark, path)), BC.versions(reqs, stored, seeds))


def test_table_change_diff(spark, tables):
    path, reqs, stored, seeds = tables
    after, _ = BC.replay(reqs, stored, seeds)
    before = BC.table_of(stored)
    names = ["customer_name", "reg_email", "reg_mob", "reg_status"]
    want = []
    for k in set(before) | set(after):
        if k not in before:
            want.append((k, "added", []))
        elif k not in after:
            want.append((k, "removed", []))
        else:
            diff = [n for n, a, b in zip(names, before[k], after[k]) if a != b]
            if diff:
                want.append((k, "changed", diff))
    assert_same(spark_rows(jobs.table_change_diff(spark, path)), want)


def test_save_rows_keep_ids(spark, tables):
    path, reqs, stored, _ = tables
    t0 = BC.table_of(stored)
    accepted = []
    for r in BC.distinct(reqs):
        if r["method"] == "POST" and r["route"] == BC.SAVE and r["body"] is not None:
            is_obj, ok, cid, vals, _ = BC.decode(r["body"])
            if is_obj and ok and not BC.too_long(r["body"]):
                accepted.append((cid, vals))
    top = max([*t0, *[c for c, _ in accepted if c is not None]], default=0)
    t = dict(t0)
    for cid, vals in accepted:
        if cid is None:
            top += 1
            cid = top
        t[cid] = BC.row_of(vals)
    assert_same(spark_rows(jobs.save_rows_keep_ids(spark, path)), BC.as_rows(t))
