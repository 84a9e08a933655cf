"""Mixing sources to target weights, with whole documents.

A source's target is met by taking every document a whole number of times and
drawing which ones are taken once more. Drawing each on its own would miss the
target by chance. The cube method draws them together: each document has a share,
the probability of being drawn, and shares are moved so that two sums stay as they
are, the words and the documents to be drawn. Three shares can always be moved that
way until one of them is 0 or 1 and so decided. At the end a few are left, and of all ways to
decide them the one that comes nearest to the target is taken.

Documents that make up a large part of their source are drawn first, and the
others' shares make up for what they are too long or too short. All others are
spread over cells of bounded size. A cell leaves two documents undecided, and
those of all cells meet in fewer cells, until each source has one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.words import BLANKS, small_batches, text_bytes

_CELL = 5000  # documents drawn together
_LARGE = 200  # a document with this part of its source's words or more is drawn first
_LAST = 12  # the shortest documents wait for the last decision, where they fit best
_INDEX = (1 << 33) - 1  # the bits of Spark's running row ids that count rows within a partition

_TYPES = {"source": "string", "target": "double", "missing": "double", "room": "double", "share": "double"}
_COLUMNS = ("source", "cells", "cell", "share", "size", "missing", "room", "doc_id", "source_size", "target", "whole", "spread")
_SHARE, _SIZE = 3, 4


def word_counts(texts: pa.Array) -> np.ndarray:
    """How many words each text has; a word is a run of anything but blanks."""
    data, offsets = text_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(BLANKS)] = False
    first = inside[data]
    first[1:] &= ~inside[data[:-1]]
    opened = offsets[:-1][np.diff(offsets) > 0]
    first[opened] = inside[data[opened]]
    return np.diff(np.concatenate(([0], np.cumsum(first)))[offsets])


def document_sizes(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """``doc_id, source, size, spread``; ``spread`` deals out documents the same way in every run."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(word_counts(batch.column(3))), batch.column(2)], ["doc_id", "source", "size", "spread"])

    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"))
    return own.select("doc_id", "source", F.xxhash64("doc_id", "text"), "text").mapInArrow(count, "doc_id long, source string, size long, spread long")


def _weighted(sources: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Give sources the weights in turn, in code point order with null last, without sorting them in one task."""
    ordered = sources.repartitionByRange(F.asc_nulls_last("source")).sortWithinPartitions(F.asc_nulls_last("source"))
    index = F.monotonically_increasing_id()
    placed = stored(ordered.select("*", F.shiftright(index, 33).alias("part"), index.bitwiseAND(F.lit(_INDEX)).alias("at")), "ordered-sources")
    before, offsets = 0, []
    for part, n in sorted(placed.groupBy("part").count().collect()):  # one row per partition
        offsets.append((part, before))
        before += n
    known = placed.sparkSession.createDataFrame(offsets, "part long, before long")
    turn = F.pmod(F.col("at") + F.col("before"), F.lit(len(weights))).cast("int") + 1
    return placed.join(known, "part").withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), turn).cast("long")).drop("part", "at", "before")


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """``source, source_size, target`` of every source.

    All words are shared out by weight. A target stops at ``most`` times the
    source's size, and what is left over is shared among the others in the same way.
    """
    sources = stored(_weighted(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "sources")
    words, open_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, limit = (words or 0) / (open_weight or 1), most * F.col("source_size")
    while True:
        above = level * F.col("weight") > limit
        full, open_weight = sources.agg(F.sum(F.when(above, limit).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        new = (words - full) / open_weight if open_weight else level
        if new <= level:
            break
        level = new
    return sources.select("source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def move(shares: list[float], sizes: list[int], draw: Random) -> list[float]:
    """Move three shares until one is 0 or 1; their sum and their sum of words stay as they are."""
    a, b, c = sizes
    way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
    ahead = [((1 - p if w > 0 else p) / abs(w), i, w > 0) for i, (p, w) in enumerate(zip(shares, way)) if w]
    back = [((p if w > 0 else 1 - p) / abs(w), i, w < 0) for i, (p, w) in enumerate(zip(shares, way)) if w]
    far, near = min(ahead), min(back)
    forward = draw.random() * (far[0] + near[0]) < near[0]  # so that each share is kept on average
    step, decided, taken = far if forward else near
    out = [min(1.0, max(0.0, p + (step if forward else -step) * w)) for p, w in zip(shares, way)]
    out[decided] = float(taken)
    return [round(p) * 1.0 if abs(p - round(p)) < 1e-9 else p for p in out]


def decide(shares: list[float], sizes: list[int], missing: float, room: float) -> list[float]:
    """Of all ways to draw a few documents, the one that comes nearest to their shares' words and number.

    ``missing`` words are to be made up for as well; later ones can take up to ``room`` words.
    """
    picks = (np.arange(1 << len(shares))[:, None] >> np.arange(len(shares))) & 1
    left = np.dot(shares, sizes) + missing - picks @ np.array(sizes, float)
    off = np.maximum(np.maximum(left - room, -left), 0)
    best = np.lexsort((np.abs(picks.sum(axis=1) - sum(shares)), np.abs(left - missing), np.round(off, 6)))[0]
    return picks[best].astype(float).tolist()


def _draw(units: DataFrame, level: int) -> DataFrame:
    """Decide the shares of all documents of each cell but two, or of all where a source has one cell only.

    Documents go through in order, so a task holds only a few undecided ones, however many a cell has.
    """

    def fly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, draw, live, waiting, done = None, Random(), [], [], []

        def enter(unit: list) -> None:
            live.append(unit)
            if len(live) == 3:
                settle(live, move([u[_SHARE] for u in live], [u[_SIZE] for u in live], draw))
                done.extend(u for u in live if u[_SHARE] in (0.0, 1.0))
                live[:] = [u for u in live if u[_SHARE] not in (0.0, 1.0)]

        def settle(some: list[list], shares: list[float]) -> None:
            for unit, share in zip(some, shares):
                unit[_SHARE] = share

        def close() -> None:
            if cell and cell[1] == 1 and waiting:
                last = live + waiting
                settle(last, decide([u[_SHARE] for u in last], [u[_SIZE] for u in last], *last[0][_SIZE + 1 : _SIZE + 3]))
                done.extend(last)
            else:
                for unit in waiting:
                    enter(unit)
                done.extend(live)
            live.clear()
            waiting.clear()

        def out() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(_COLUMNS)
            done.clear()
            kinds = {"string": pa.string(), "double": pa.float64()}
            return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(_TYPES.get(n), pa.int64())) for n, c in zip(_COLUMNS, columns)], list(_COLUMNS))

        for batch in batches:
            for unit in map(list, zip(*(c.to_pylist() for c in batch.columns))):
                if cell != (now := tuple(unit[:_SHARE])):
                    close()
                    cell, draw = now, Random(f"{level} {now}")
                if unit[_SHARE] in (0.0, 1.0):
                    done.append(unit)
                    continue
                waiting.append(unit)
                if len(waiting) > _LAST:
                    enter(waiting.pop(0))
            yield out()
        close()
        yield out()

    order = ["source", "cells", "cell", F.desc("size"), "spread", "doc_id"]
    dealt = units.select(*_COLUMNS).repartition("source", "cells", "cell").sortWithinPartitions(*order)
    return dealt.mapInArrow(fly, ", ".join(f"{name} {_TYPES.get(name, 'long')}" for name in _COLUMNS))


def _with_rate(units: DataFrame, rate: Column) -> DataFrame:
    """Split how often documents are to be taken into whole times and the share of one more."""
    exact = F.when(F.abs(rate - F.round(rate)) < 1e-9, F.round(rate)).otherwise(rate)
    return units.withColumn("rate", exact).withColumn("whole", F.floor("rate").cast("long")).withColumn("share", F.col("rate") - F.col("whole"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    most: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How often each document is taken: ``doc_id, source, size, source_size, target, copies``.

    Sources get the ``weights`` in turn, in code point order with null last, and
    share 100 percent of all words by them; no document is taken more than ``most``
    times, so a small source stops there and leaves the rest to the others. Sizes and targets are in
    words. The copies of a source's documents come as near to its target as whole
    documents allow. A null text has size 0. Rows that repeat an id are drawn each on
    their own. The same table gives the same mix in every run. An empty table gives no rows.
    """
    sizes = stored(document_sizes(docs, id_col, source_col, text_col), "document-sizes")
    targets = stored(source_targets(sizes, weights, most), "source-targets")
    large = (F.col("size") > 0) & (F.col("size") * _LARGE >= F.col("source_size"))

    def beside(sources: DataFrame) -> DataFrame:
        named = sources.withColumnRenamed("source", "own")
        return sizes.join(named, F.col("source").eqNullSafe(F.col("own"))).drop("own")

    parts = beside(targets).groupBy("source", "source_size", "target").agg(
        F.sum(F.when(large, 0).otherwise(F.col("size"))).alias("rest"), F.greatest(F.lit(1), F.ceil(F.count_if(~large) / _CELL)).alias("cells")
    )
    parts = stored(parts, "source-parts")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    first = _with_rate(beside(parts).where(large), rate).withColumns(
        {"cells": F.lit(1), "cell": F.lit(0), "missing": F.col("rate") * F.col("rest"), "room": most * F.col("rest").cast("double")}
    )
    done = [stored(_draw(first, 0), "drawn-documents")]

    taken = done[0].groupBy("source").agg(F.sum((F.col("whole") + F.col("share")) * F.col("size")).alias("taken")).withColumnRenamed("source", "own")
    left = parts.join(taken, F.col("source").eqNullSafe(F.col("own")), "left").drop("own")
    missing = F.col("target") - F.coalesce("taken", F.lit(0.0))
    rest_rate = F.when(F.col("rest") > 0, F.least(F.lit(float(most)), F.greatest(F.lit(0.0), missing / F.col("rest")))).otherwise(0.0)
    units = _with_rate(beside(stored(left.withColumn("rest_rate", rest_rate), "source-rests")).where(~large), F.col("rest_rate"))
    units = units.withColumns({"cell": F.pmod("spread", "cells"), "missing": F.lit(0.0), "room": F.lit(0.0)})
    cells = parts.agg(F.max("cells")).first()[0] or 1
    while True:
        drawn = stored(_draw(units, len(done)), "drawn-documents")
        decided = F.col("share").isin(0.0, 1.0)
        done.append(drawn.where(decided))
        if cells == 1:
            break
        fewer = F.ceil(2 * F.col("cells") / _CELL)
        units, cells = drawn.where(~decided).withColumn("cells", fewer).withColumn("cell", F.pmod("cell", "cells")), -(-2 * cells // _CELL)
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    return every.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("share")).cast("long").alias("copies"))
