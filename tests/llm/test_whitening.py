"""Whitened vectors against numpy's eigenvectors, exact sums against Python integers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import whitening
from tidemark.llm.queries import whitened_rows
from tidemark.session import run_folder

BIG = (1 << 53) + 1


def vectors(spark, rows, steps=1024, shift=100_000):
    df = spark.createDataFrame(rows, "id long, embedding array<float>")
    return df.select("id", whitening.fixed_point(F.col("embedding"), steps, shift).alias("vector"))


def test_equals_numpy_on_sound_rows(spark, rng):
    made = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * [3, 1, 1, .1, .1, .01] + 5).astype(np.float32)
    rows = [(BIG + i, [float(c) for c in v]) for i, v in enumerate(made)]
    odd = [(1, None), (2, []), (3, [float("nan")] * 6), (4, [float("inf")] * 6), (5, [None] * 6), (6, [1e30] * 6), (7, [1.0])]
    got = whitened_rows(vectors(spark, rows + odd), 8, run_folder(spark, "white")).collect()
    x = np.floor(1024 * made.astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ parts / np.sqrt(values))[:, ::-1]
    sums = [int(s) for s in x.sum(axis=0)]
    exact = [sum((len(x) * int(c) - s) ** 2 for c, s in zip(row, sums)) for row in x]

    assert len(got) == 300 * 6
    table = np.zeros((300, 6))
    for r in got:
        table[r["id"] - BIG, r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (300, exact[r["id"] - BIG])
        assert r["explained"] == pytest.approx(values[6 - r["component"]] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-7)
    assert np.allclose(np.abs((table * want).mean(axis=0)), 1)  # one sign for all rows


def test_components_without_variance_are_left_out(spark):
    flat = [(i, [float(i % 4), 2.0 * (i % 4), 7.0]) for i in range(8)] + [(None, [1.0, 2.0, 7.0])] * 2
    got = whitened_rows(vectors(spark, flat), 8, run_folder(spark, "white")).collect()
    assert {r["component"] for r in got} == {1} and len(got) == 10 and got[0]["explained"] == pytest.approx(1)


def test_equal_vectors_and_no_vectors(spark):
    for rows in ([(1, [1.0, 2.0])] * 3, [(1, None)], []):
        assert whitened_rows(vectors(spark, rows), 8, run_folder(spark, "white")).collect() == []


def test_large_entries_stay_exact(spark):
    rows = [(0, [1.0e6, 0.0]), (1, [-1.0e6, 3.0]), (2, [5.0, 1.0e6])]
    x = [[int(c * 1024) + 7 for c in v] for _, v in rows]
    fitted = whitening.fit(vectors(spark, rows, shift=7))
    got = {r["id"]: int(r["deviation"]) for r in whitening.whiten(vectors(spark, rows, shift=7), fitted, 2).collect()}
    sums = [sum(c) for c in zip(*x)]
    assert list(fitted.sums) == sums
    assert got == {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}


@pytest.mark.parametrize("dims, rank", [(1, 1), (7, 7), (8, 3), (40, 40)])
def test_rotated_factor_gives_the_eigenvectors(rng, dims, rank):
    half = rng.normal(size=(dims, rank)) * np.logspace(0, -3, rank)
    values, parts = whitening.rotate(whitening.pivoted_cholesky(half @ half.T))
    assert len(values) == rank and np.allclose(parts.T @ parts, np.eye(rank), atol=1e-12)
    assert np.allclose(parts * values @ parts.T, half @ half.T, atol=1e-12) and np.all(np.diff(values) <= 0)
