"""Whiten vectors: turn them so that their first directions are uncorrelated and equally strong.

Vectors hold whole numbers (see ``fixed_point``), so their sums and products are exact and don't
depend on how Spark deals the rows. Two passes over the vectors give their means and, centred by
them, their scatter. A pivoted Cholesky factor of the scatter is then rotated, pair of columns by
pair, until its columns are orthogonal (one-sided Jacobi): their squared lengths are the eigenvalues
of the covariance and their directions the components. Only this factor, as wide as a vector, is
worked on outside the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import short_batches

#: Entries at or beyond this many steps count as not finite: they leave no room for exact sums.
LIMIT = float(1 << 40)
#: Exact totals of any table: 38 digits.
TOTAL = pa.decimal128(38, 0)


def fixed_point(vector: Column, steps: int, shift: int = 0) -> Column:
    """Every entry in whole steps of ``1 / steps``, rounded down, plus ``shift``.

    Null when the vector is null or empty, or holds a null, NaN, infinite or far too large entry.
    """
    scaled = F.transform(vector.cast("array<double>"), lambda c: c * F.lit(float(steps)))
    # NaN compares as larger than any number.
    sound = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < F.lit(LIMIT), F.lit(False)))
    return F.when(sound & (F.size(scaled) > 0), F.transform(scaled, lambda c: F.floor(c) + F.lit(shift)))


@dataclass
class Whitening:
    """What whitening needs to know of a table, and how strong its components are."""

    n: int                  # vectors
    sums: np.ndarray        # exact sum of every dimension, as Python integers
    eigenvalues: np.ndarray  # of the covariance, falling; those without variance are left out
    components: np.ndarray  # one unit column for each eigenvalue
    trace: float            # total variance


def common_length(rows: DataFrame, vector: str = "vector") -> int:
    """The length that most vectors have (the longer one in a tie), or 0 without any."""
    sizes = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("size")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return top["size"] if top else 0


def fit(rows: DataFrame) -> Whitening | None:
    """Means and components of the column ``vector``, whole numbers of one length; None without rows."""
    dims = common_length(rows)
    if not dims:
        return None
    rows = rows.where(F.size("vector") == dims).select("vector")
    totals = _totals(rows, dims, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(totals[-1]), totals[:-1]
    centre = _nearest(sums, n)
    upper = np.triu_indices(dims)
    scatter = np.zeros((dims, dims), dtype=object)
    scatter[upper] = _totals(rows, dims, lambda x: _products(x - centre)[upper])
    scatter = np.triu(scatter) + np.triu(scatter, 1).T
    # The centre is off the mean by half a step at most; this takes out the rest, exactly.
    off = sums - n * centre.astype(object)
    covariance = ((n * scatter - np.outer(off, off)) / (n * n)).astype(float)
    values, components = rotate(pivoted_cholesky(covariance))
    return Whitening(n, sums, values, components, float(np.trace(covariance)))


def whiten(rows: DataFrame, fitted: Whitening, components: int) -> DataFrame:
    """Every vector of the fitted length, centred, on the first components, each divided by its deviation.

    ``rows`` has an ``id`` of any type, also null or repeated, and a ``vector``. Columns: ``id``,
    ``whitened`` (array of doubles, shorter if fewer components have any variance) and ``deviation``:
    the squared distance from the mean times the squared number of vectors, exact.
    """
    short_batches(rows)
    n, dims, centre = fitted.n, len(fitted.sums), _nearest(fitted.sums, fitted.n)
    off = fitted.sums - n * centre.astype(object)
    scale = fitted.components[:, :components] / np.sqrt(fitted.eigenvalues[:components])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = _matrix(batch.column("vector"), dims) - centre
            whitened = (y - (off / n).astype(float)) @ scale
            ends = np.arange(len(y) + 1, dtype=np.int32) * scale.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(ends, whitened.ravel()),
                 pa.array(_squares(y, n, off).tolist(), TOTAL)], ["id", "whitened", "deviation"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.where(F.size("vector") == dims).select("id", "vector").mapInArrow(
        project, f"id {kind}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the covariance of the column ``whitened`` is from the identity, by its worst entry."""
    z = [F.get("whitened", F.lit(i)) for i in range(components)]
    errors = [F.abs(F.covar_pop(z[i], z[j]) - F.lit(float(i == j))) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*errors))).first()[0] if errors else None


# ---------------------------------------------------------------------------------------
# Exact totals over all tasks
# ---------------------------------------------------------------------------------------


def _totals(rows: DataFrame, dims: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of what ``of`` gives for one, as Python integers; one row a task and number."""
    short_batches(rows)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column("vector"), dims)).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total.tolist(), TOTAL)], ["cell", "total"])

    cells = rows.mapInArrow(add, "cell int, total decimal(38,0)").groupBy("cell").agg(F.sum("total").alias("total"))
    return np.array([int(r["total"]) for r in cells.orderBy("cell").collect()], dtype=object)


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _nearest(sums: np.ndarray, n: int) -> np.ndarray:
    """The whole numbers nearest to the means."""
    return np.array([(2 * s + n) // (2 * n) for s in sums], dtype=np.int64)


def _products(y: np.ndarray) -> np.ndarray:
    """Exact ``y.T @ y``: in floating point while no sum can round, else in Python integers."""
    if len(y) * int(np.abs(y).max()) ** 2 < 1 << 53:
        y = y.astype(float)
        return (y.T @ y).astype(np.int64)
    y = y.astype(object)
    return y.T @ y


def _squares(y: np.ndarray, n: int, off: np.ndarray) -> np.ndarray:
    """Exact sum of ``(n * y - off) ** 2`` of every row."""
    peak = n * int(np.abs(y).max(initial=0)) + max(abs(o) for o in off)
    kind = np.int64 if y.shape[1] * peak**2 < 1 << 63 else object
    return ((n * y.astype(kind) - off.astype(kind)) ** 2).sum(axis=1)


# ---------------------------------------------------------------------------------------
# Eigenvectors of a small symmetric matrix
# ---------------------------------------------------------------------------------------


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``f`` with ``f @ f.T`` equal to ``matrix``, as many columns as its rank.

    Each step takes the row with the largest variance left. With its rows in that order, ``f`` is
    lower triangular.
    """
    left, order = np.diag(matrix).copy(), np.arange(len(matrix))
    factor = np.zeros_like(matrix)
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    for k in range(len(matrix)):
        best = k + np.argmax(left[order[k:]])
        order[[k, best]] = order[[best, k]]
        pivot, rest = order[k], order[k:]
        if left[pivot] <= least:
            return factor[:, :k]
        factor[rest, k] = (matrix[rest, pivot] - factor[rest, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        left[rest] -= factor[rest, k] ** 2
    return factor


def rotate(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors, as columns, of ``factor @ factor.T``.

    Pairs of columns are turned until all are orthogonal. Every turn of the table of players gives
    disjoint pairs, which are turned together; a full round meets every pair once.
    """
    columns = factor.shape[1]
    a = np.pad(factor, ((0, 0), (0, columns % 2)))
    players = np.arange(a.shape[1])
    half, worst = len(players) // 2, 1.0
    while columns > 1 and worst > max(len(a), 10) * np.finfo(float).eps:
        worst = 0.0
        for _ in range(len(players) - 1):
            i, j = players[:half], players[half:][::-1]
            x, y = a[:, i], a[:, j]
            both, xx, yy = (x * y).sum(axis=0), (x * x).sum(axis=0), (y * y).sum(axis=0)
            turn = np.abs(both) > np.finfo(float).eps * np.sqrt(xx * yy)
            worst = max(worst, np.max(np.abs(both[turn]) / np.sqrt(xx * yy)[turn], initial=0))
            ratio = (yy - xx) / np.where(turn, 2 * both, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            a[:, i], a[:, j] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            players[1:] = np.roll(players[1:], 1)
    lengths = np.sqrt((a * a).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")[:columns]
    return lengths[order] ** 2, a[:, order] / lengths[order]
