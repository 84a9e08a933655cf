"""Whitening of embeddings: uncorrelated components of equal spread.

Entries are first put on a grid of whole numbers, so that sums over all vectors are
exact and don't depend on how the rows are spread over tasks. Three passes follow:

1. Sum up all vectors; this gives the mean.
2. Take the mean off each vector and sum up the products of all pairs of entries,
   which gives the covariance. Its leading eigenvectors are found on the driver,
   as the matrix is only as large as a vector is long.
3. Project the vectors on them and measure how far the result's covariance is
   from the identity.

What is sent to the tasks is as large as the matrix, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.eigen import leading_components
from marketlens.llm.words import small_batches

STEPS = 64  # grid steps per unit
SHIFT = 1_000_000  # where zero lies on the grid
_LARGEST = 2.0**40  # larger entries have no place on the grid
_FLAT = 1e-11  # part of the largest variance below which a component is rounding noise
_BATCH = 2 << 20
_EXACT = pa.decimal128(38, 0)


def grid(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors in a batch, and their entries as whole numbers."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False) == length)
    entries = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), length)
    usable = (np.abs(entries) < _LARGEST).all(axis=1)  # false for what is missing or not finite
    return rows[usable], np.floor(entries[usable] * STEPS).astype(np.int64) + SHIFT


@dataclass
class Whitening:
    """The fitted projection. ``total`` holds the exact sums of the ``n`` vectors' entries on the grid."""

    n: int
    total: list[int]
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def __post_init__(self) -> None:
        self.middle = np.array([s // max(self.n, 1) for s in self.total], np.int64)
        self.rest = [s - self.n * m for s, m in zip(self.total, self.middle.tolist())]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors without the mean; its whole part goes first, so large means cost no digits."""
        return (x - self.middle) - np.array([r / self.n for r in self.rest])

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each vector the sum of (n * x - total)**2 over its entries, exactly."""
        away, rest = x - self.middle, np.array(self.rest, object)
        largest = int(np.abs(away).max(initial=0)) + 1
        if x.shape[1] * largest * max(largest, self.n) < 1 << 62:
            rest = rest.astype(np.int64)
        else:
            away = away.astype(object)
        squares, crossed, own = (away * away).sum(axis=1).tolist(), (away @ rest).tolist(), sum(r * r for r in self.rest)
        return [self.n * self.n * a - 2 * self.n * b + own for a, b in zip(squares, crossed)]


def _sums(vectors: DataFrame, length: int) -> tuple[int, list[int]]:
    """The number of usable vectors and the sum of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(length, object)
        for batch in small_batches(batches, _BATCH):
            x = grid(batch.column(1), length)[1]
            n, total = n + len(x), total + x.sum(axis=0).astype(object)
        places = pa.array(np.arange(-1, length, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([places, pa.array([n, *map(int, total)], _EXACT)], ["place", "total"])

    found = dict(vectors.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total")).collect())
    return int(found.get(-1, 0)), [int(found.get(i, 0)) for i in range(length)]


def _products(vectors: DataFrame, length: int, size: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The summed products of all pairs of the ``size`` values that ``prepare`` makes of each vector."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in small_batches(batches, _BATCH):
            y = prepare(grid(batch.column(1), length)[1])
            total += y.T @ y
        for i in range(size):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size - i, i, np.int32)), pa.array(np.arange(i, size, dtype=np.int32)), pa.array(total[i, i:])], ["i", "j", "product"])

    sums = vectors.mapInArrow(multiply, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    out = np.zeros((size, size))
    for i, j, product in sums.collect():  # one row per pair of entries
        out[i, j] = out[j, i] = product
    return out


def _vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))


def fit(table: DataFrame, most: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening:
    """Learn mean and components from all vectors of ``table``.

    Vectors that are null, or hold an entry that is null, not finite or beyond
    2**40 in size, are left out, and so are those of another length than most have.
    Components without spread can't be brought to equal spread, so there may be
    fewer than ``most``. Without any usable vector there are none.
    """
    vectors = _vectors(table, id_col, vector_col)
    lengths = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = usual.length if usual else 0
    n, total = _sums(vectors, length)
    model = Whitening(n, total, np.zeros(0), np.zeros((length, 0)), np.zeros(0))
    if not n or not length:
        return model
    covariance = _products(vectors, length, length, model.centred) / n
    values, directions = leading_components(covariance, most)
    kept = values > _FLAT * max(values.max(initial=0), 0.0)
    model = Whitening(n, total, values[kept], directions[:, kept], values[kept] / max(np.trace(covariance), 1e-300))
    size = int(kept.sum())
    if size:
        # The mean went before projecting, so the projections have mean 0 already.
        spread = _products(vectors, length, size, model.project) / n
        model.identity_error = float(np.abs(spread - np.eye(size)).max())
    return model


def whiten(table: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: ``vec_id, component, whitened, explained, deviation``.

    Components are numbered from 1 by falling variance; ``explained`` is the part of
    the whole variance that a component has. ``deviation`` is the vector's exact squared
    distance from the mean on the grid, times the square of the number of vectors fitted. Rows that repeat
    an id are projected each on their own; a null id stays null.
    """
    shared = table.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        size = len(own.variances)
        for batch in small_batches(batches, _BATCH):
            rows, x = grid(batch.column(1), len(own.total))
            each = pa.array(np.repeat(np.arange(len(rows)), size))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)).take(each),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                    pa.array(own.project(x).ravel()),
                    pa.array(np.tile(own.explained, len(rows))),
                    pa.array(own.deviations(x), _EXACT).take(each),
                ],
                ["vec_id", "component", "whitened", "explained", "deviation"],
            )

    columns = "vec_id long, component int, whitened double, explained double, deviation decimal(38,0)"
    return _vectors(table, id_col, vector_col).mapInArrow(project if len(model.variances) else lambda _: iter(()), columns)
