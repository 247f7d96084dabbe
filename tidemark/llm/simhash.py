"""SimHash near-duplicates by the generalised pigeonhole principle.

Fingerprints within ``distance`` bits of each other are found exactly. The 64 bits are dealt to
m parts, with bits that vary together in one part, and part i gets a threshold t_i. If the
thresholds add up to ``distance - m + 1``, two fingerprints that differ in at most ``distance``
bits are within t_i in at least one part (a threshold of -1 skips the part). Dynamic programming
picks the thresholds with the fewest expected candidates; every candidate is verified.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import sieved, text_rows
from tidemark.operators.components import connected_components
from tidemark.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints from which part and threshold costs are estimated. They affect the speed only.
SAMPLE = 3000
#: Buckets with more fingerprints are linked by masked fingerprints instead of pair by pair.
CROWDED = 1000
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the XXH64 hashes (seed 42) of all word shingles, repeats included.

    A-Z count as lower case and words are runs without ASCII white space. A text of fewer words
    is one shingle, and one without words has fingerprint zero.
    """
    w = text.encode().translate(LOWER).split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[k:] for k in range(words)))) if len(w) > words else [b" ".join(w)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], ">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[i:i + 4096].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` for every row; ``fp`` is the fingerprint as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return text_rows(docs, key, text).select("id", of("text").alias("fp"))


def correlated_parts(bits: np.ndarray, m: int) -> list[list[int]]:
    """Deal the columns of a 0/1 matrix to m parts, each grown from its most correlated bits."""
    centred = bits - bits.mean(axis=0)
    scale = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred / np.outer(scale, scale))
    rest, parts = list(range(BITS)), []
    for k in range(m):
        size = len(rest) // (m - k)
        part = [max(rest, key=lambda b: alike[b, rest].sum())]
        rest.remove(part[0])
        while len(part) < size:
            part.append(max(rest, key=lambda b: alike[b, part].sum()))
            rest.remove(part[-1])
        parts.append(sorted(part))
    return parts


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds (from -1) that add up to ``total`` at the least cost; costs[i][t + 1] is part i's at t."""
    best = {0: (0.0, [])}
    for cost in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for done, (spent, chosen) in best.items():
            for t, c in enumerate(cost, -1):
                if done + t not in reached or spent + c < reached[done + t][0]:
                    reached[done + t] = (spent + c, [*chosen, t])
        best = reached
    return best[total]


def probe_plan(sample: np.ndarray, n: int, distance: int) -> list[tuple[int, int]]:
    """``(bit mask, threshold)`` of each part to probe, for n fingerprints of which some are given.

    The cost of a part is its rows, plus the pairs it is expected to bring: the share of the
    sample's pairs that are within the threshold there, or that of random bits if larger.
    """
    bits = (sample.astype(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
    options = []
    for m in range(1, distance + 2):
        parts, costs = correlated_parts(bits, m), []
        for part in parts:
            b = bits[:, part]
            ones = b.sum(axis=1)
            apart = np.rint(ones[:, None] + ones[None, :] - 2 * b @ b.T)
            pairs, cost = max(1, len(b) * (len(b) - 1)), [0.0]
            for t in range(distance + 1):
                masks, close = comb(len(part), t), sum(comb(len(part), k) for k in range(t + 1))
                near = ((apart <= t).sum() - len(b)) / pairs
                cost.append(n * masks + n * n / 2 * max(near, close / 2 ** len(part)))
            costs.append(cost)
        cost, thresholds = allocate(costs, distance - m + 1)
        options.append((cost, [(sum(1 << i for i in p), t) for p, t in zip(parts, thresholds) if t >= 0]))
    return min(options)[1]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def keeping(mask: int, cleared: int) -> list[int]:
    """The masks left when any ``cleared`` bits are taken out of ``mask``, as signed integers."""
    bits = [1 << i for i in range(BITS) if mask >> i & 1]
    return [signed(mask - sum(c)) for c in combinations(bits, cleared)]


def masked(fps: DataFrame, masks: list[int]) -> DataFrame:
    """``(fp, mask, bucket)``: each fingerprint once for every mask, with the bits under it."""
    every = F.split(F.lit(" ".join(map(str, masks))), " ").cast("array<bigint>")
    return fps.select("fp", F.explode(every).alias("mask")).withColumn("bucket", F.col("fp").bitwiseAND(F.col("mask")))


def links_within(fps: DataFrame, distance: int, work: str) -> DataFrame:
    """Links ``(a, b)`` that join distinct fingerprints into the components of all close pairs.

    Two fingerprints are within t bits in a part exactly if they agree there after t bits are
    cleared, so each part brings buckets of equal masked values. In a bucket of up to ``CROWDED``
    fingerprints, the candidates are its pairs. The fingerprints of larger ones are instead
    written once for every choice of ``distance`` cleared bits among all 64. Those equal after that
    are close, and all are linked to the least of them. So no bucket costs its square, and no
    link is lost.
    """
    n = fps.count()
    sample = fps.orderBy(F.xxhash64("fp")).limit(SAMPLE).toPandas().fp.to_numpy(np.int64)
    masks = [m for part, t in (probe_plan(sample, n, distance) if n > 1 else []) for m in keeping(part, t)]
    if not masks:
        return fps.selectExpr("fp AS a", "fp AS b")
    buckets = masked(fps, masks)
    sizes = materialize(buckets.groupBy("mask", "bucket").count().where("count > 1"), f"{work}/buckets")
    calm = buckets.join(sizes.where(F.col("count") <= CROWDED), ["mask", "bucket"]).drop("count")
    links = (calm.withColumnRenamed("fp", "a").join(calm.withColumnRenamed("fp", "b"), ["mask", "bucket"])
             .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    crowded = sizes.where(F.col("count") > CROWDED)
    if crowded.isEmpty():
        return links
    many = materialize(buckets.join(crowded, ["mask", "bucket"]).select("fp").distinct(), f"{work}/crowded")
    close = masked(many, keeping((1 << BITS) - 1, distance))
    least = close.groupBy("mask", "bucket").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    return links.union(close.join(least, ["mask", "bucket"]).where("fp <> b").select(F.col("fp").alias("a"), "b"))


def near_duplicates(docs: DataFrame, work: str, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(id, fp, component)`` for every row with an id; the component is its least id.

    Texts are in one component if their fingerprints are linked, directly or through others, at
    ``distance`` or fewer bits. Null and empty texts have fingerprint zero and are linked like any
    others. Rows that repeat an id are all returned.
    """
    rows = materialize(fingerprints(docs, key, text, words).where("id is not null"), f"{work}/fingerprints")
    fps = materialize(rows.groupBy("fp").agg(F.min("id").alias("first")), f"{work}/distinct")
    groups = connected_components(links_within(fps.select("fp"), distance, work), f"{work}/components")
    roots = materialize(fps.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
                        .select("fp", "first", F.coalesce("component", "fp").alias("root")), f"{work}/roots")
    least = roots.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(roots.join(least, "root").select("fp", "component"), "fp").select("id", "fp", "component")


def one_of_each(docs: DataFrame, work: str, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                distance: int = MAX_DISTANCE) -> DataFrame:
    """The row with the least id of each component, with all its columns.

    If that id is on several rows, one of them stays. Rows without an id are in no component and stay.
    """
    found = materialize(near_duplicates(docs, work, key, text, words, distance), f"{work}/found")
    others = found.where("id <> component").select("id").distinct()
    twice = found.where("id = component").groupBy("id").count().where("count > 1").select("id")
    rows = docs.select(docs[key].alias("id"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    some = materialize(others.withColumn("is_first", F.lit(False)).union(twice.withColumn("is_first", F.lit(True))), f"{work}/marked")
    marked = sieved(rows, some, ["id"]).join(some, "id", "left")
    return (sieved(rows, some, ["id"], "left_anti").select("row.*")
            .union(marked.where("is_first IS NULL").select("row.*"))
            .union(marked.where("is_first").dropDuplicates(["id"]).select("row.*")))


def as_hex(fp: Column) -> Column:
    """A signed 64-bit integer as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
