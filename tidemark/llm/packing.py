"""Packing documents into training sequences along a space-filling curve.

Every text gets a hashed trigram vector, projected to a few dimensions. The position of that
point on a Hilbert curve is its sort key: neighbours on the curve are alike. Documents are
range-sorted by key, tokenised in that order and cut into sequences of equal length, so a
sequence holds documents that resemble each other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_by_id, text_rows

SEQUENCE = 1024
END_ID = 0
DIMENSIONS = 4
LEVELS = 12
HASHED = 512

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@cache
def projection() -> np.ndarray:
    """A fixed random direction for each dimension."""
    return np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS))


def project(text: str) -> np.ndarray:
    """A text's point in the unit cube. Texts of under three bytes have the centre.

    Trigram counts are damped by a square root and scaled to length one, so the length of a
    text hardly moves its point.
    """
    b = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.full(DIMENSIONS, 0.5)
    grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    v = np.sqrt(np.bincount(grams >> np.uint32(23), minlength=HASHED))
    return 1 / (1 + np.exp(-3 * (v / np.linalg.norm(v)) @ projection()))


def hilbert_key(points: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """The position of each point of the unit cube (one a row) on a Hilbert curve.

    Level by level, the curve's cells are reflected and their axes exchanged so that the Gray
    code order of the cells joins up; the bits of the result are the cell numbers of all levels.
    """
    x = np.clip((points * (1 << levels)).astype(np.int64), 0, (1 << levels) - 1).T.copy()
    dims = len(x)
    for level in range(levels - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            upper = x[i] >> level & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(levels - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(flip)
    for level in range(levels - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | x[i] >> level & 1
    return key


#: White space before a blank, in any reading of the term: some tokenizers take both together.
TWO_BLANKS = re.compile("[\x00-\x20\x7f-\xa0\u1680\u180e\u2000-\u206f\u3000\ufeff] ")
#: At most so many words are kept with their ids, none of them longer than this.
KEPT_WORDS, KEPT_CHARS = 1 << 20, 40


class TokenIds(dict):
    """The tokenizer's ids of texts, as little-endian 32-bit numbers; most words are looked up.

    A byte-level tokenizer splits every text where a blank follows a visible character, so the ids of a
    text are those of its words, each with the blank before it. This dictionary holds words without the
    blank. When it is half full, only words that are met again stay. Texts with other white space before
    a blank, and all texts of other tokenizers, are encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.older = Tokenizer.from_file(path), {}
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        self.by_words = (parts["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"]
                         and not split["add_prefix_space"] and not any(
                             " " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]))

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.encode(" " + word)
        if len(word) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str) -> np.ndarray:
        if not self.by_words or TWO_BLANKS.search(text):
            return np.frombuffer(self.encode(text), "<u4")
        first, *words = text.split(" ")
        return np.frombuffer(self.encode(first) + b"".join(map(self.__getitem__, words)), "<u4")


@cache
def token_ids(path: str) -> TokenIds:
    """One dictionary for each tokenizer file and Python process."""
    return TokenIds(path)


class Sequences:
    """Cuts a stream of documents into full sequences, and its end into powers of two."""

    def __init__(self, first_id: int, size: int):
        self.next_id, self.size = first_id, size
        self.open: list[tuple] = []
        self.filled = 0
        self.done: list[tuple] = []

    def add(self, doc, ids: np.ndarray, start: int = 0, total: int | None = None) -> None:
        total = len(ids) if total is None else total
        at = 0
        while at < len(ids):
            part = ids[at:at + self.size - self.filled]
            self.open.append((doc, start + at, len(part), total, self.next_id, self.filled, part))
            self.filled += len(part)
            at += len(part)
            if self.filled == self.size:
                self.close()

    def close(self) -> None:
        self.done += self.open
        self.next_id, self.open, self.filled = self.next_id + 1, [], 0

    def finish(self) -> None:
        """Deal what is open to sequences of power-of-two lengths, which need no padding."""
        rest, left, size = self.open, self.filled, self.size
        self.open, self.filled = [], 0
        for doc, start, _, total, _, _, ids in rest:
            at = 0
            while at < len(ids):
                if not self.filled:
                    self.size = 1 << left.bit_length() - 1
                    left -= self.size
                part = ids[at:at + self.size - self.filled]
                self.add(doc, part, start + at, total)
                at += len(part)
        self.size = size

    def take(self) -> pd.DataFrame:
        rows, self.done = self.done, []
        return pd.DataFrame([(*r[:6], r[6].astype("<u4").tobytes()) for r in rows],
                            columns=["id", *(c.split()[0] for c in PIECES.split(", "))])


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE,
         end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document in a sequence, with its token ids (little-endian, 32 bits).

    A document is its text's tokens, then ``end_id``; a null or empty text is ``end_id`` alone. Each
    token lies in exactly one piece. All sequences are full, but for the last of each partition:
    its tokens go to shorter sequences, each as long as a power of two. So nothing is padded.
    Rows that repeat an id are documents of their own. Sequence ids are unique, not dense.
    """
    @F.pandas_udf("long")
    def curve(texts: pd.Series) -> pd.Series:
        return pd.Series(hilbert_key(np.array([project(t) for t in texts]).reshape(-1, DIMENSIONS)), dtype="int64")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = token_ids(tokenizer_file)
        out = Sequences(TaskContext.get().partitionId() << 32, size)
        for batch in batches:
            for i in range(0, len(batch), 50):
                some = batch.iloc[i:i + 50]
                for doc, words in zip(some.id, some.text):
                    out.add(doc, np.append(ids.of(words), np.uint32(end_id)))
                yield out.take()
        out.finish()
        yield out.take()

    rows = text_rows(docs, key, text)
    rows = rows.select("id", "text", curve("text").alias("curve"), F.xxhash64("id", "text").alias("tie"))
    ordered = rows.repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie", "id")
    return map_by_id(ordered.select("id", "text"), cut, PIECES)
