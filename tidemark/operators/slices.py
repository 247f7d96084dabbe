"""Exact places of rows in many sort orders at once, only where they are asked for.

Sorting the table once per order costs a shuffle of the whole table for each. Here a small
sample of rows cuts every order into slices. One pass counts the rows of each slice, which
gives the exact place where it begins; then only the rows of wanted slices are shuffled, and
ranked within their slice. The sample decides where slices begin, never what is counted, so
the places are exact whatever it holds.

An order is a tuple of (column, "asc" or "desc") that ends with the table key; nulls are lowest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Order = tuple[tuple[str, str], ...]


def _places(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each value's place among the sorted ``known``: even if it is one of them, odd between them."""
    at = np.searchsorted(known, values)
    same = np.zeros(len(values), dtype=bool)
    inside = at < len(known)
    same[inside] = known[at[inside]] == values[inside]
    return 2 * at + 1 + same


class Slices:
    """Finds the slice of rows in each of ``orders``, cut at the rows of ``sample``."""

    def __init__(self, orders: list[Order], sample: pa.Table):
        self.orders = orders
        self.width = sample.num_rows + 1
        self.known: dict[str, np.ndarray] = {}
        self.prefixes: dict[Order, np.ndarray] = {}
        columns = {c: self._values(sample[c].combine_chunks()) for c in sample.column_names}
        for c, (values, filled) in columns.items():
            self.known[c] = np.array(sorted(set(values[filled])), dtype=values.dtype)
        self._find(columns, learn=True)

    @staticmethod
    def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        filled = column.is_valid().to_numpy(zero_copy_only=False)
        if pa.types.is_integer(column.type):
            column = column.fill_null(0)
        return column.to_numpy(zero_copy_only=False), filled

    def _find(self, columns: dict, learn: bool = False) -> list[np.ndarray]:
        codes = {}
        for c, (values, filled) in columns.items():
            codes[c] = np.zeros(len(values), dtype=np.int64)  # null: below all values
            codes[c][filled] = _places(values[filled], self.known[c])
        rows = len(next(iter(codes.values())))
        found: dict[Order, np.ndarray] = {(): np.zeros(rows, dtype=np.int64)}
        for order in self.orders:
            for n, (c, direction) in enumerate(order, start=1):
                if order[:n] in found:
                    continue
                top = 2 * len(self.known[c]) + 2
                key = found[order[:n - 1]] * (top + 1) + (top - codes[c] if direction == "desc" else codes[c])
                if learn:
                    self.prefixes[order[:n]] = np.unique(key)
                found[order[:n]] = _places(key, self.prefixes[order[:n]])
        return [found[order] // 2 for order in self.orders]

    def of(self, columns: dict[str, pa.Array]) -> list[np.ndarray]:
        """For each order, the slice of every row."""
        return self._find({c: self._values(a) for c, a in columns.items()})

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of each slice (``_at``: order * width + slice) in the batches of one task."""
        counts = np.zeros((len(self.orders), self.width), dtype=np.int64)
        for batch in batches:
            for n, at in enumerate(self.of({c: batch[c] for c in self.known})):
                counts[n] += np.bincount(at, minlength=self.width)
        flat = counts.ravel()
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], names=["_at", "_n"])

    def wanted(self, columns: dict[str, pa.Array], wanted: np.ndarray) -> pa.Array:
        """For each row, the list of those of its slices that are marked in ``wanted``."""
        at = np.stack([a + n * self.width for n, a in enumerate(self.of(columns))], axis=1)
        keep = wanted[at]
        offsets = np.concatenate([[0], np.cumsum(keep.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(at[keep].astype(np.int64)))
