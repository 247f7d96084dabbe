"""Plain-Python versions of the load rules, line by line, used to check the Spark jobs."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

KEYS = ["customerId", "customerName", "regEmail", "regMob", "regStatus"]
BOM = "﻿"
INT = re.compile(r"[+-]?[0-9]+")


class Raw(str):
    """A JSON number kept as written."""


def _no_constants(name):
    raise ValueError(name)


def parse_object(value: str):
    """The line as a dict when it is exactly one JSON object, else None."""
    text = value[:-1] if value.endswith("\r") else value
    if text.startswith(BOM):
        text = text[1:]
    try:
        obj = json.loads(text, parse_float=Raw, parse_int=Raw, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def strict_int(text):
    if text is None or not INT.fullmatch(text):
        return None
    n = int(text)
    return n if -2**31 <= n <= 2**31 - 1 else None


def table(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def current_lines(rows: list[dict]) -> list[dict]:
    latest = {}
    for r in rows:
        latest[r["file_name"]] = max(latest.get(r["file_name"], r["generation"]), r["generation"])
    out = {}
    for r in rows:
        last = r["file_name"].split("/")[-1]
        if last.startswith("_") or last.startswith("."):
            continue
        if r["generation"] == latest[r["file_name"]]:
            out[(r["file_name"], r["generation"], r["line_no"])] = r
    return list(out.values())


def pre_reason(value: str):
    """(reason or None, bound row or None) before the key check."""
    obj = parse_object(value)
    if obj is None:
        return "malformed_json", None
    vals = {k: as_text(obj.get(k)) for k in KEYS}
    if any(vals[k] is None for k in KEYS):
        return "missing_field", None
    cid, status = strict_int(vals["customerId"]), strict_int(vals["regStatus"])
    if cid is None or status is None:
        return "bad_int", None
    if any(len(vals[k]) > 255 for k in ("customerName", "regEmail", "regMob")):
        return "too_long", None
    return None, (cid, vals["customerName"], vals["regEmail"], vals["regMob"], status)


def reasons(lines: list[dict], stored_ids: set[int]) -> dict[tuple, tuple]:
    """Per current line key: (reason, bound row)."""
    pre = {}
    for r in current_lines(lines):
        pre[(r["file_name"], r["generation"], r["line_no"])] = pre_reason(r["value"])
    counts = {}
    for reason, row in pre.values():
        if reason is None:
            counts[row[0]] = counts.get(row[0], 0) + 1
    out = {}
    for k, (reason, row) in pre.items():
        if reason is None and (row[0] in stored_ids or counts[row[0]] > 1):
            reason = "duplicate_key"
        out[k] = (reason, row)
    return out
