"""Quality rules: base checks of a text, and a hashed n-gram likelihood ratio against the corpus.

A document is scored by how much likelier its byte trigrams are under the texts of a trusted
target than under the raw corpus. Both are multinomials over hashed buckets. The raw one has one
added count a bucket, and the target has ``PRIOR`` added counts spread like the raw corpus, so
trigrams that a small target lacks by chance weigh little. The sum of the log ratios is divided by
the number of trigrams, so long and short texts compare, and every document is kept or rejected by
the same fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_rows

BUCKETS = 1 << 16
PRIOR = 10_000
#: Least mean log ratio a trigram (in nats) of a kept document.
THRESHOLD = -0.5
#: Trusted documents used for the target, at most; those with the least hash of their id.
MAX_TRUSTED = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

CHECKS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, score double, kept boolean")


def trigram_buckets(data: bytes) -> np.ndarray:
    """The hash bucket of each byte trigram; a text of under three bytes has none."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row a bucket seen in the partition: trigrams of trusted texts and of all texts."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, trusted in zip(batch.text, batch.trusted):
            n = np.bincount(trigram_buckets(text.encode()), minlength=BUCKETS)
            counts[1] += n
            if trusted:
                counts[0] += n
    seen = np.flatnonzero(counts[1])
    yield pd.DataFrame({"bucket": seen, "target": counts[0][seen], "raw": counts[1][seen]})


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", text: str = "text",
               max_trusted: int = MAX_TRUSTED) -> np.ndarray:
    """The log ratio of every bucket, from counts over all documents.

    ``trusted_ids`` has one column. At most ``max_trusted`` of its ids are used, so their list
    can be sent to every task. Without trusted documents all ratios are zero and the score
    rejects nothing.
    """
    ids = trusted_ids.toDF("id").where("id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("id"), "id").limit(max_trusted).withColumn("trusted", F.lit(True))
    rows = text_rows(docs, key, text).join(F.broadcast(ids), "id", "left")
    counts = (rows.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
              .mapInPandas(count_trigrams, "bucket int, target long, raw long")
              .groupBy("bucket").agg(F.sum("target"), F.sum("raw")).toPandas().to_numpy(np.int64))
    totals = np.zeros((2, BUCKETS))
    totals[:, counts[:, 0]] = counts[:, 1:].T
    if not totals[0].any():
        return np.zeros(BUCKETS)
    raw = (totals[1] + 1) / (totals[1].sum() + BUCKETS)
    return np.log((totals[0] + PRIOR * raw) / (totals[0].sum() + PRIOR)) - np.log(raw)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five words that occurs twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + h[k:k + n]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[which] > 1)
    edge[starts] += 1
    np.add.at(edge, starts + WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def judge(text: str, ratios: np.ndarray, threshold: float) -> tuple:
    """The columns of ``CHECKS`` for one text. Words are runs without ASCII white space."""
    data = text.encode()
    words = data.split()
    spaces = len(data) - sum(map(len, words))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    buckets = trigram_buckets(data)
    score = float(ratios[buckets].mean()) if len(buckets) else 0.0
    return (len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeats, failed, score,
            not failed and score >= threshold)


def quality_checks(text: Column, ratios: np.ndarray, threshold: float = THRESHOLD) -> Column:
    """All checks of a text as a struct; a null text counts as empty and is rejected."""
    names = [c.split()[0] for c in CHECKS.split(", ")]

    @F.pandas_udf(CHECKS)
    def checks(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t or "", ratios, threshold) for t in texts], columns=names)

    return checks(text)
