"""Removing long repeated byte strings, by grouping windows by hashes, from coarse to fine.

A repeat is a 400-byte window that occurs more than once. Windows are grouped in three steps, and
one that is alone in its group leaves. They are never put in order.

- The first key is the window's *core*: its 200-byte string with the least hash, and the
  place of that string in the window. Equal windows have equal cores. Neighbouring windows mostly
  share one, so a run of windows with one core travels as a single row (a *stretch*).
- The second key is the hash of all bytes of the stretch. Copied passages end here: all
  windows of equal stretches are repeats.
- Only stretches that share a core and still differ, as at the ends of a copied passage, are
  taken apart. Their last key, ``digit``, is the hash of each single window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_by_id, sieved, text_rows, with_texts
from tidemark.session import materialize

WINDOW = 400
CORE = 200
#: Window starts handled at once, which bounds the memory for very long texts.
SLAB = 1 << 20
#: Rows of one key that are joined in one task. The keys of a very common passage have many more.
SHARE = 4096

_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 32) - 1)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes of any substrings of a slab, from one running sum."""

    up = powers(_BASE, SLAB + 2 * WINDOW)
    down = powers(pow(_BASE, -1, 1 << 64), SLAB + 2 * WINDOW)

    codes = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h ^= h >> np.uint64(32)
        return h * np.uint64(0xD6E8FEB86659FD93)


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima to both sides of block borders."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with one core: first start, number of windows, core hash, hash of all bytes."""
    out = []
    for at in range(0, len(text) - WINDOW + 1, SLAB):
        data = np.frombuffer(text[at:at + SLAB + WINDOW - 1], np.uint8)
        hasher = Hasher(data)
        starts = np.arange(len(data) - CORE + 1)
        cores = hasher.of(starts, starts + CORE)
        place = (sliding_least(cores & ~_LOW | starts.astype(np.uint64), WINDOW - CORE + 1) & _LOW).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(first, append=len(place))
        core = place[first]
        whole = hasher.of(first, first + count + WINDOW - 1) + (core - first).astype(np.uint64)
        out.append((first + at, count, cores[core], whole))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else ()


def find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for i, text in zip(batch.index, batch.text):
            if part := stretches(text.encode()):
                found.append((np.full(len(part[0]), i), *part))
        if found:
            row, first, count, core, whole = (np.concatenate(c) for c in zip(*found))
            yield pd.DataFrame({"id": batch.id.loc[row].to_numpy(), "sum": batch["sum"].loc[row].to_numpy(),
                                "first": first, "count": count, "core": core.view(np.int64),
                                "whole": whole.view(np.int64)})


def find_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every window of the given stretches."""
    for batch in batches:
        for doc, total, text, parts in zip(batch.id, batch["sum"], batch.text, batch.parts):
            data = np.frombuffer(text.encode(), np.uint8)
            found = []
            for part in parts:
                at, n = part["first"], np.arange(part["count"])
                digit = Hasher(data[at:at + len(n) + WINDOW - 1]).of(n, n + WINDOW)
                found.append((n + at, np.full(len(n), part["core"]), digit.view(np.int64)))
            start, core, digit = (np.concatenate(c) for c in zip(*found))
            yield pd.DataFrame({"id": doc, "sum": total, "first": start, "core": core, "digit": digit})


def cut_out(data: bytes, starts, ends) -> tuple[bytes, int, int]:
    """What is left without the given spans, the number of bytes removed, and of maximal removed runs."""
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    gone = np.cumsum(edge)[:-1] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def cut_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch.id, batch.text, batch.spans):
            at = np.array([(s["first"], s["end"]) for s in spans], np.int64).reshape(-1, 2)
            rows.append((doc, len(text.encode()), *cut_out(text.encode(), at[:, 0], at[:, 1])))
        yield pd.DataFrame(rows, columns=["id", "n_bytes", "kept", "n_removed", "n_spans"])


def with_counted(rows: DataFrame, counts: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """The rows whose ``keys`` are in ``counts``, which has each key once and its number of rows, ``count``.

    The rows of a key with more than ``SHARE`` are dealt by the hash of ``by`` to several tasks. Every task
    gets the list of these keys, at most one for ``SHARE`` rows.
    """
    keyed = counts.select(*keys, F.ceil(F.col("count") / SHARE).cast("int").alias("parts"))
    dealt = rows.join(F.broadcast(keyed.where("parts > 1")), keys, "left").withColumn(
        "part", F.pmod(F.xxhash64(*by), F.coalesce("parts", F.lit(1))).cast("int"))
    parts = keyed.select(*keys, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.join(parts, [*keys, "part"], "left_semi").select(*rows.columns)


def remove_repeats(docs: DataFrame, work: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, kept, n_removed, n_spans)``: each text without all bytes in a repeated window.

    A window counts as repeated if its bytes also start anywhere else, in the same text (overlaps
    included) or another. ``kept`` is binary, since a cut can fall inside a character. Null texts
    are empty. Repeated rows are texts of their own, so they remove each other.
    """
    rows = text_rows(docs, key, text).select("id", F.xxhash64("text").alias("sum"), "text")
    found = map_by_id(rows.where(F.octet_length("text") >= WINDOW), find_stretches,
                      "sum long, first long, count long, core long, whole long")
    found = found.withColumns({"first": F.col("first").cast("int"), "count": F.col("count").cast("int")})

    shared = materialize(found.groupBy("core").count().where(F.col("count") > 1), f"{work}/shared")
    together = materialize(with_counted(found, shared, ["core"], ["id", "first"]), f"{work}/cores")
    kinds = materialize(together.groupBy("core", "whole").agg(
        F.count("*").alias("count"), F.min(F.struct("id", "sum", "first", "count")).alias("one")), f"{work}/stretches")
    equal = (with_counted(together, kinds.where(F.col("count") > 1), ["core", "whole"], ["id", "first"])
             .select("id", "sum", "first", (F.col("first") + F.col("count") + F.lit(WINDOW - 1)).alias("end")))

    mixed = kinds.groupBy("core").count().where(F.col("count") > 1)
    apart = materialize(with_counted(kinds, mixed, ["core"], ["whole"]).select("one.*", "core").groupBy("id", "sum").agg(
        F.collect_list(F.struct("first", "count", "core")).alias("parts")), f"{work}/apart")
    windows = materialize(map_by_id(with_texts(rows, apart).select("id", "sum", "text", "parts"), find_windows,
                                    "sum long, first long, core long, digit long"), f"{work}/windows")
    again = materialize(windows.groupBy("core", "digit").count().where(F.col("count") > 1), f"{work}/again")
    single = (with_counted(windows, again, ["core", "digit"], ["id", "first"])
              .select("id", "sum", "first", (F.col("first") + F.lit(WINDOW)).alias("end")))

    spans = materialize(equal.union(single).groupBy("id", "sum").agg(
        F.collect_set(F.struct("first", "end")).alias("spans")), f"{work}/spans")
    cut = with_texts(rows, spans, "left").select(
        "id", "text", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
    whole = sieved(rows, spans, ["id", "sum"], "left_anti").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.encode("text", "UTF-8").alias("kept"),
        F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    return whole.union(map_by_id(cut, cut_texts, "n_bytes long, kept binary, n_removed long, n_spans long"))
