"""Benchmark decontamination: documents that hold an item of a benchmark, also a slightly changed one.

An item is found if some passage of the document turns into it with few edits (words inserted,
left out or replaced). The search has three steps:

- *Seeds.* With at most k edits, one of any k + 1 separate pieces of the item is unchanged. So each
  place where the first words of a piece occur gives a window of the item's size; no other window can match.
- *Walks.* A random walk along the words of a window embeds it so that edit distance becomes Hamming
  distance: every symbol is written, and a coin thrown for step and symbol decides if the walk moves on.
  Window and item are compared at a few sampled steps, for several walks; one equal sample is enough.
- *Check.* The exact edit distance of the passages that are left.

Items go to every task, in blocks of bounded size; documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import keep_rows, text_of, text_rows

#: Share of an item's words that may be edited.
EDITS = 0.2
#: Items of fewer words are found only if nothing is changed, and shorter ones than ``EXACT_WORDS`` never,
#: as any text may hold them.
LEAST_WORDS, EXACT_WORDS = 8, 4
SEED_WORDS = 3
#: Samples of ``SAMPLED`` steps from each of ``WALKS`` walks. They find over 0.99 of the passages at the limit of edits.
WALKS, SAMPLES, SAMPLED = 4, 16, 2
#: Walks along windows with many edits drift apart, so they end after this many words.
WALKED = 64
#: Items whose words one task holds at once.
BLOCK_ITEMS = 5000
#: Words of windows embedded or checked at once.
SLAB = 1 << 20

FOUND = "array<struct<item:long,edits:int,n_words:int>>"


#: Scripts without blanks between words: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")


def words(text: str) -> list[str]:
    """The words of a text in lower case, without punctuation. Unspaced scripts count by characters."""
    return WORD.findall(text.lower())


def walk(windows: np.ndarray, coins: np.ndarray) -> np.ndarray:
    """The symbols that a random walk along each window (one a row) writes at each of its steps.

    The coin of a step and symbol is the highest bit of a random linear function, of which ``coins``
    holds factor and summand for each step. Windows end in a column of zeros, where walks stay.
    """
    flat, place = windows.ravel(), np.arange(len(windows)) * windows.shape[1]
    last = place + windows.shape[1] - 1
    out = np.empty((len(coins), len(windows)), windows.dtype)
    for step, (factor, summand) in enumerate(coins):
        out[step] = symbol = flat[place]
        place = np.minimum(place + (symbol.astype(np.uint32) * factor + summand >> np.uint32(31)), last)
    return out


def least_edits(regions: np.ndarray, item: np.ndarray) -> np.ndarray:
    """The edit distance of the item to the best passage of each region (one a row)."""
    ramp = np.arange(regions.shape[1] + 1)
    cost = np.zeros((len(regions), len(ramp)), np.int64)
    for word in item:
        new = cost + 1
        np.minimum(new[:, 1:], cost[:, :-1] + (regions != word), out=new[:, 1:])
        cost = np.minimum.accumulate(new - ramp, axis=1) + ramp
    return cost.min(axis=1)


class Finder:
    """Looks for a block of items in many texts at once."""

    def __init__(self, items: list[tuple[int, str]], share: float, least_words: int):
        self.vocabulary: dict[str, int] = {}
        self.keys, self.edits, lists, seeds = [], [], [], []
        # By length, so that windows looked at together are about equally long.
        for w, key in sorted(((words(text or ""), key) for key, text in items), key=lambda x: len(x[0])):
            if len(w) < EXACT_WORDS:
                continue
            ids = [self.vocabulary.setdefault(x, len(self.vocabulary) + 1) for x in w]
            edits = min(int(share * len(w)), len(w) // SEED_WORDS - 1) if len(w) >= least_words else 0
            seeds += [(*ids[c:c + SEED_WORDS], len(lists), c) for c in (i * len(w) // (edits + 1) for i in range(edits + 1))]
            lists.append(np.array(ids, np.int32))
            self.keys.append(key)
            self.edits.append(edits)
        self.sizes = np.array([len(x) for x in lists], np.int64)
        self.longest = int(self.sizes.max(initial=0))
        self.items = lists
        table = np.array(seeds, np.int64).reshape(-1, SEED_WORDS + 2)
        code = self.codes(table[:, :SEED_WORDS].T)
        order = np.argsort(code, kind="stable")
        self.seed_codes, self.seed_items = code[order], table[order, SEED_WORDS:]
        rng = np.random.default_rng(3)
        self.walks = []
        flat, begins = np.concatenate([*lists, np.zeros(1, np.int32)]), np.cumsum(self.sizes) - self.sizes
        for _ in range(WALKS if lists else 0):
            coins = rng.integers(0, 1 << 32, (2 * WALKED, 2), np.uint32)
            at = (rng.random((SAMPLES * SAMPLED, len(lists))) * 2 * np.minimum(self.sizes, WALKED)).astype(np.int64)
            self.walks.append((coins, at, self.samples(flat, begins, self.sizes, coins, at)))

    @staticmethod
    def samples(ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray, coins: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What a walk along each window of ``ids`` writes at the steps ``at``."""
        ramp = np.arange(min(sizes.max(initial=0), WALKED) + 1)
        windows = np.where(ramp < np.minimum(sizes, WALKED)[:, None], ids[np.minimum(begins[:, None] + ramp, len(ids) - 1)], 0)
        return np.take_along_axis(walk(windows, coins[:2 * len(ramp)]), at, axis=0)

    def codes(self, parts) -> np.ndarray:
        """One number for ``SEED_WORDS`` neighbouring words; a rare clash only costs a check."""
        code = np.zeros(len(parts[0]), np.int64)
        for p in parts:
            code = code * (len(self.vocabulary) + 1) + p
        return code

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For every text, ``(key, edits, words)`` of each item in it."""
        out: list[list] = [[] for _ in texts]
        if not self.keys:
            return out
        gap = [0] * 2 * self.longest
        ids, begins = list(gap), []
        for text in texts:
            begins.append(len(ids))
            ids += map(self.vocabulary.get, words(text), repeat(0))
            ids += gap
        ids = np.array(ids, np.int32)
        known = ids[:1 - SEED_WORDS] > 0
        for k in range(1, SEED_WORDS):
            known &= ids[k:len(known) + k] > 0
        known = np.flatnonzero(known)
        code = self.codes([ids[known + k] for k in range(SEED_WORDS)])
        first, last = (np.searchsorted(self.seed_codes, code, side) for side in ("left", "right"))
        times = last - first
        place = np.repeat(known, times)
        rank = np.arange(len(place)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
        which, offset = self.seed_items[rank].T
        hits = np.unique(which * len(ids) + place - offset)
        close = [hits[i:i + SLAB // WALKED][self.alike(ids, hits[i:i + SLAB // WALKED])] for i in range(0, len(hits), SLAB // WALKED)]
        which, start = np.divmod(np.concatenate(close) if close else hits, len(ids))
        doc = np.searchsorted(begins, start + self.sizes[which] // 2, side="right") - 1
        for k in np.unique(which):
            size, most = self.sizes[k], self.edits[k]
            # Starts that are no further apart than the item's edits are checked together.
            near, first = np.unique(start[which == k] // (most + 1), return_index=True)
            mine = np.flatnonzero(which == k)[first]
            width = size + 3 * most + 1
            at_once = max(1, SLAB // width)
            edits = np.concatenate([
                least_edits(ids[near[i:i + at_once, None] * (most + 1) - most + np.arange(width)], self.items[k])
                for i in range(0, len(near), at_once)])
            for d in np.unique(doc[mine][edits <= most]):
                out[d].append((self.keys[k], int(edits[doc[mine] == d].min()), int(size)))
        return out

    def alike(self, ids: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Whether some sample of steps is the same for a window and its item."""
        which, start = np.divmod(hits, len(ids))
        same = np.zeros(len(hits), bool)
        for coins, at, wanted in self.walks:
            equal = self.samples(ids, start, self.sizes[which], coins, at[:, which]) == wanted[:, which]
            same |= equal.reshape(SAMPLES, SAMPLED, -1).all(axis=1).any(axis=0)
        return same


def blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark, block by block."""
    block: list[tuple[int, str]] = []
    for row in items.select(key, text).toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == BLOCK_ITEMS:
            yield block
            block = []
    yield block


def items_in(text: Column, items: DataFrame, key: str = "item_id", item_text: str = "text", edits: float = EDITS,
             least_words: int = LEAST_WORDS) -> Column:
    """The benchmark items that a text holds, as an array of ``(item, edits, n_words)``.

    Null and empty texts hold none. Items of fewer than ``least_words`` words are found unchanged only, and
    those of fewer than ``EXACT_WORDS`` never.
    """
    def search(block: list[tuple[int, str]]) -> Column:
        made: list[Finder] = []

        @F.pandas_udf(FOUND)
        def found(texts: pd.Series) -> pd.Series:
            if not made:
                made.append(Finder(block, edits, least_words))
            return pd.Series([[dict(zip(("item", "edits", "n_words"), x)) for x in hits]
                              for hits in made[0].find([t or "" for t in texts])], dtype=object)

        return found(text)

    return F.concat(*[search(b) for b in blocks(items, key, item_text)])


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, item, edits, n_words)`` for every item in every document; clean documents have no row."""
    rows = text_rows(docs, key, text)
    return rows.select("id", F.explode(items_in(F.col("text"), items)).alias("x")).select("id", "x.*")


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no item, with all their columns."""
    return keep_rows(docs, F.size(items_in(text_of(docs, text), items)) == 0)
