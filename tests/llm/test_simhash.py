"""Fingerprints and groups against plain versions that compare all pairs."""

import numpy as np
import xxhash

from tidemark.llm import simhash as s


def test_fingerprint():
    def plain(text):
        w = "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\n", " ").split(" ")
        w = [x for x in w if x]
        grams = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or [" ".join(w)] if w else []
        h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    for text in ("", " \n", "One", "one TWO", "É a B c d", "a b c a b c a b c", "x\ty\nz w"):
        assert s.fingerprint(text) % (1 << 64) == plain(text)


def test_all_close_fingerprints_are_linked(spark, tmp_path, rng, monkeypatch):
    base = rng.integers(0, 1 << 63, 40)
    close = [int(b) ^ sum({1 << int(k) for k in rng.integers(0, 63, rng.integers(0, 4))}) for b in np.repeat(base, 12)]
    fps = sorted(set(close))
    df = spark.createDataFrame([(f,) for f in fps], "fp bigint")
    wanted = {(a, b) for a in fps for b in fps if a > b and (a ^ b).bit_count() <= 2}

    def groups(links):
        root = {f: f for f in fps}
        for a, b in links:
            ra, rb = a, b
            while root[ra] != ra:
                ra = root[ra]
            while root[rb] != rb:
                rb = root[rb]
            root[max(ra, rb)] = min(ra, rb)
        out = {}
        for f in fps:
            r = f
            while root[r] != r:
                r = root[r]
            out[f] = r
        return out

    for crowded in (1000, 2):
        monkeypatch.setattr(s, "CROWDED", crowded)
        found = {(r.a, r.b) for r in s.links_within(df, 2, str(tmp_path / str(crowded))).collect()}
        assert groups(found) == groups(wanted)


def test_one_of_each_group_stays(spark, tmp_path):
    rows = [(3, "a b c d e", "x"), (2, "a b c d e", "y"), (2, "a b c d e", "y"), (5, None, ""), (4, "", ""), (9, "far away from all others", ""),
            (None, "a b c d e", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component string")
    kept = s.one_of_each(docs, str(tmp_path / "a"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 4, 9]
    assert s.one_of_each(docs.limit(0), str(tmp_path / "b")).count() == 0
