"""Plain-Python versions of the change-request rules: a sequential replay and the batch writes."""

from __future__ import annotations

import re

from brute import as_text, parse_object, strict_int

SAVE, ITEM, SEED = "/insert", "/customerDetailses/{id}", "/postCD"
VALUES = ["customerName", "regEmail", "regMob", "regStatus"]
DIGITS = re.compile(r"[0-9]+")


def distinct(requests):
    by_seq = {}
    for r in requests:
        by_seq.setdefault(r["seq"], r)
    return [by_seq[s] for s in sorted(by_seq)]


def decode(body):
    """(is_object, ok, id, values dict, present keys) under the lenient decode."""
    obj = parse_object(body) if body is not None else None
    if obj is None:
        return False, False, None, {}, set()
    id_text = as_text(obj.get("customerId"))
    ok = id_text is None or strict_int(id_text) is not None
    vals = {k: as_text(obj.get(k)) for k in VALUES}
    vals["regStatus"] = strict_int(vals["regStatus"])
    return True, ok, strict_int(id_text), vals, set(obj) & {"customerId", *VALUES}


def status_bad(body):
    obj = parse_object(body)
    t = as_text(obj.get("regStatus"))
    return t is not None and strict_int(t) is None


def too_long(body):
    obj = parse_object(body)
    return any(len(t) > 255 for t in (as_text(obj.get(k)) for k in ("customerName", "regEmail", "regMob"))
               if t is not None)


def row_of(vals):
    return (vals.get("customerName"), vals.get("regEmail"), vals.get("regMob"), vals.get("regStatus"))


def table_of(rows):
    return {r["customer_id"]: (r["customer_name"], r["reg_email"], r["reg_mob"], r["reg_status"]) for r in rows}


def as_rows(table):
    return [(k, *v) for k, v in table.items()]


def refusal(r):
    method, route, body = r["method"], r["route"], r["body"]
    kind = {("POST", SAVE): "save", ("POST", SEED): "seed", ("PUT", ITEM): "put",
            ("PATCH", ITEM): "patch", ("DELETE", ITEM): "delete"}.get((method, route))
    if kind is None:
        return kind, "malformed_body"
    if kind == "seed":
        return kind, None
    if kind in ("put", "patch", "delete") and not (r["path_id"] and DIGITS.fullmatch(r["path_id"])):
        return kind, "bad_id"
    if kind == "delete":
        return kind, None
    is_obj, ok, _, _, _ = decode(body)
    if not is_obj:
        return kind, "malformed_body"
    if kind in ("save", "put") and not ok:
        return kind, "bad_id"
    if status_bad(body):
        return kind, "bad_int"
    if too_long(body):
        return kind, "too_long"
    return kind, None


def replay(requests, stored, seeds, history=None):
    """Sequential replay; returns (final table, outcomes {seq: (outcome, id, reason)}).

    With a ``history`` list, every write appends (id, seq, deleted, values)."""
    t = _Tracked(table_of(stored), history)
    held = max(t, default=0)
    out = {}
    seed_rows = sorted(seeds, key=lambda s: s["customer_id"])
    for r in distinct(requests):
        t.seq = r["seq"]
        held = step(t, held, r, seed_rows, out)
    return dict(t), out


def step(t, held, r, seed_rows, out):
    """Apply one request to table ``t``; returns the new largest id held."""
    kind, reason = refusal(r)
    if reason is not None:
        out[r["seq"]] = ("refused", None, reason)
        return held
    if kind == "seed":
        for s in seed_rows:
            vals = (s["customer_name"], s["reg_email"], s["reg_mob"], s["reg_status"])
            if s["customer_id"] in t:
                t[s["customer_id"]] = vals
            else:
                held += 1
                t[held] = vals
        out[r["seq"]] = ("seeded", None, None)
        return held
    if kind == "save":
        _, _, cid, vals, _ = decode(r["body"])
        if cid is not None and cid in t:
            t[cid] = row_of(vals)
            out[r["seq"]] = ("replaced", cid, None)
        else:
            held += 1
            t[held] = row_of(vals)
            out[r["seq"]] = ("inserted", held, None)
        return held
    pid = int(r["path_id"])
    if kind == "put":
        _, _, _, vals, _ = decode(r["body"])
        if pid in t:
            t[pid] = row_of(vals)
            out[r["seq"]] = ("replaced", pid, None)
        else:
            held += 1
            t[held] = row_of(vals)
            out[r["seq"]] = ("inserted", held, None)
    elif kind == "patch":
        if pid not in t:
            out[r["seq"]] = ("no_op", pid, None)
            return held
        _, _, _, vals, present = decode(r["body"])
        cur = list(t[pid])
        for i, k in enumerate(VALUES):
            if k in present:
                cur[i] = vals[k]
        t[pid] = tuple(cur)
        out[r["seq"]] = ("patched", pid, None)
    else:
        if pid in t:
            del t[pid]
            out[r["seq"]] = ("deleted", pid, None)
        else:
            out[r["seq"]] = ("no_op", pid, None)
    return held


class _Tracked(dict):
    """A table that records each write of a row in seq order."""

    def __init__(self, rows, history):
        super().__init__(rows)
        self.history = history
        self.seq = None

    def __setitem__(self, k, v):
        super().__setitem__(k, v)
        if self.history is not None:
            self.history.append((k, self.seq, False, v))

    def __delitem__(self, k):
        super().__delitem__(k)
        if self.history is not None:
            self.history.append((k, self.seq, True, (None, None, None, None)))


def versions(requests, stored, seeds):
    """Rows (id, version, from_seq, to_seq, deleted, values...) of every row version."""
    history = []
    replay(requests, stored, seeds, history)
    per = {}
    for r in stored:
        per[r["customer_id"]] = [(None, False, (r["customer_name"], r["reg_email"], r["reg_mob"], r["reg_status"]))]
    for k, seq, deleted, vals in history:
        per.setdefault(k, [None]).append((seq, deleted, vals))
    out = []
    for k, vs in per.items():
        for i, v in enumerate(vs):
            if v is None:
                continue
            nxt = vs[i + 1][0] if i + 1 < len(vs) else None
            out.append((k, i, v[0], nxt, v[1], *v[2]))
    return out


def batch_saves(requests, stored, method="POST", route=SAVE):
    """Batch save (POST /insert) or replace (PUT by id) against the table before the batch.

    Returns (final table, responses [(seq, id, created, values)])."""
    t0 = table_of(stored)
    t = dict(t0)
    nxt = max(t0, default=0)
    responses = []
    for r in distinct(requests):
        if r["method"] != method or r["route"] != route or r["body"] is None:
            continue
        is_obj, ok, cid, vals, _ = decode(r["body"])
        if not (is_obj and ok) or too_long(r["body"]):
            continue
        if method == "PUT":
            if not (r["path_id"] and DIGITS.fullmatch(r["path_id"])):
                continue
            cid = int(r["path_id"])
        if cid is not None and cid in t0:
            t[cid] = row_of(vals)
            responses.append((r["seq"], cid, False, *row_of(vals)))
        else:
            nxt += 1
            t[nxt] = row_of(vals)
            responses.append((r["seq"], nxt, True, *row_of(vals)))
    return t, responses


def batch_patches(requests, stored):
    t = table_of(stored)
    for r in distinct(requests):
        if r["method"] != "PATCH" or r["route"] != ITEM:
            continue
        kind, reason = refusal(r)
        if reason is not None:
            continue
        pid = int(r["path_id"])
        if pid not in t:
            continue
        _, _, _, vals, present = decode(r["body"])
        cur = list(t[pid])
        for i, k in enumerate(VALUES):
            if k in present:
                cur[i] = vals[k]
        t[pid] = tuple(cur)
    return t
