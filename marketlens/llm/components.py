"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

_EDGE = "a long, b long"
_HELD = 1 << 18


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a task by edges to the smallest node they connect, at most ``_HELD`` nodes or so at a time."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def close() -> pa.RecordBatch:
        pairs = [(x, r) for x in list(parent) if (r := find(x)) != x]
        parent.clear()
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) > _HELD:
            yield close()
    if parent:
        yield close()


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest neighbour of ``a``.

    A join instead of a window: the minimum is combined before the shuffle, and
    the edges of a node with very many neighbours can be split over tasks.
    """
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that has an edge; the root is the component's smallest node.

    ``edges`` has the long columns ``a`` and ``b``. Two steps alternate: every
    node ties its larger neighbours, then its smaller ones, to the smallest node
    it knows. The edges never grow in number, and after about as many rounds as
    the logarithm of the longest path each component is a star around its root.
    Every round is written to shared storage.
    """
    now = edges.where("a <> b").mapInArrow(_roots, _EDGE).distinct()
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a")
        down = large.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = _with_least(down)
        ties = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        now = stored(ties, "components")
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    own = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(own)
