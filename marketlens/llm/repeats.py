"""Removal of passages that repeat word for word, across documents or within one.

A window of consecutive words counts as a repeat if the same words also start
earlier. Comparing all windows would move the whole corpus through a shuffle many
times over, so a count-min sketch tells first which windows can repeat at all:

1. Each window is represented by its anchor, the smallest hash among the short
   word runs in it; equal windows have equal anchors, and about one word in seven
   is one. Each task counts its anchors in a sketch of two rows, and the tasks'
   sketches are merged. The sums may be too high but never too low.
2. Windows whose anchor is counted once are left alone. The others are grouped
   by their exact words, and every one but the earliest is marked.
3. Words inside marked windows are removed.

A window that repeats always has a count of two or more, so none is lost. The
merged sketch keeps one bit per cell ("twice or more"). It has eight cells per
expected anchor, up to a fixed size; a larger corpus fills it more, which sends
more windows to the exact step and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.bitfield import BitField
from marketlens.llm.words import BLANKS, Words, find_words, mix, shingle_hashes, small_batches, whole_shingles

_ROWS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SLICE = 16  # a slice of the sketch has 2**16 cells
_NO_ID = -(1 << 63)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each value and the ``width - 1`` after it (fewer at the end)."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:-step] = pick(out[:-step], out[step:]) if step < len(out) else out[:-step]
        done += step
    return out


def anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all whole windows, the anchor of each, and every anchor once per place it stands at."""
    short = max(1, size * 2 // 5)
    runs, span = shingle_hashes(words, short), size - short + 1
    whole = whole_shingles(words, size)
    least = _sliding(runs, span, np.minimum)
    # A run is an anchor if some window that holds it has it as its least.
    reach = _sliding(np.where(whole, least, 0)[::-1], span, np.maximum)[::-1]
    windows = np.flatnonzero(whole)
    return windows, least[windows], runs[(reach == runs) & (reach > 0)]


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((hashes * np.uint64(_ROWS[row])) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)


@dataclass
class Sketch:
    """The merged count-min sketch: one bit per cell, set if it was counted twice or more."""

    field: np.ndarray
    bits: int
    rows: int

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may have been counted twice; never wrong where it says no."""
        out = np.ones(len(hashes), bool)
        for row in range(self.rows):
            cells = _cells(hashes, row, self.bits)
            out &= (self.field[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 > 0
        return out


def sketch(texts: DataFrame, hashes: Callable[[pa.Array], np.ndarray], rows: int, cells_per_byte: float, most_bits: int = 29) -> Sketch:
    """Count what ``hashes`` finds in each batch of texts; merge the sketches of all tasks."""
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(most_bits, max(_SLICE, int(volume * cells_per_byte).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            cells, times = np.unique(np.concatenate(kept), return_counts=True)
            kept.clear()
            parts, first = np.unique(cells >> _SLICE, return_index=True)
            # Cells counted more than once are listed twice; more makes no difference.
            low = (cells & 0xFFFF).astype("<u2")
            ends = [*first[1:].tolist(), len(cells)]
            lists = [np.concatenate([low[a:b], low[a:b][times[a:b] > 1]]).tobytes() for a, b in zip(first.tolist(), ends)]
            return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array(lists, pa.binary())], ["slice", "cells"])

        for batch in small_batches(batches):
            found = hashes(batch.column(0))
            kept += [_cells(found, row, bits) for row in range(rows)]
            if sum(map(len, kept)) > 1 << 22:
                yield flush()
        if kept:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                once, twice = sums.setdefault(part, (np.zeros(1 << _SLICE, bool), np.zeros(1 << _SLICE, bool)))
                cells = np.frombuffer(raw, "<u2")
                twice[cells[once[cells]]] = True
                ordered = np.sort(cells)
                twice[ordered[1:][ordered[1:] == ordered[:-1]]] = True
                once[cells] = True
        found = [(part, np.packbits(twice).tobytes()) for part, (_, twice) in sums.items() if twice.any()]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.int32()), pa.array([x for _, x in found], pa.binary())], ["slice", "cells"])

    merged = texts.select("text").mapInArrow(count, "slice int, cells binary").repartition("slice").mapInArrow(merge, "slice int, cells binary")
    out = np.zeros(rows << (bits - 3), np.uint8)
    for part, raw in merged.toLocalIterator():
        at = part << (_SLICE - 3)
        out[at : at + len(raw)] = np.frombuffer(raw, np.uint8)
    return Sketch(out, bits, rows)


def repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, copy, start, length``: runs of windows whose words also start earlier.

    ``texts`` has ``doc_id, text`` and the hashes of both, ``spread`` and ``copy``. In the result ``copy``
    is 0 for an id that only one row has, which spares the shuffle a hash per window. Equal rows
    count as one, so they don't repeat each other.
    """
    shared_ids = BitField.of(texts.groupBy("doc_id", "spread").count().where("count > 1").select("spread"))
    counted = sketch(texts, lambda x: anchors(find_words(x, BLANKS), size)[2], rows=2, cells_per_byte=1 / 6)
    shared = texts.sparkSession.sparkContext.broadcast((counted, shared_ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, ambiguous = shared.value
        for batch in small_batches(batches):
            words = find_words(batch.column(3), BLANKS)
            at, anchor, _ = anchors(words, size)
            at = at[repeated.repeated(anchor)]
            if not at.size:
                continue
            owner = np.searchsorted(words.bounds, at, "right") - 1
            spread, copies = (batch.column(i).to_numpy() for i in (1, 2))
            copies = np.where(ambiguous.has(spread.view(np.uint64)), copies, 0)
            doc, copy = batch.column(0).fill_null(_NO_ID).to_numpy()[owner], copies[owner]
            start = at - words.bounds[owner]
            one, two = shingle_hashes(words, size)[at], shingle_hashes(words, size, seed=1)[at]
            order = np.lexsort((start, copy, doc, two, one))
            head = np.ones(len(at), bool)
            head[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
            first = order[np.flatnonzero(head)][np.cumsum(head) - 1]
            again = np.zeros(len(at), bool)
            again[order] = (doc[order] != doc[first]) | (copy[order] != copy[first]) | (start[order] != start[first])
            # Repeats within the batch are settled here, and go on as runs.
            own = np.flatnonzero(again)
            breaks = np.concatenate(([True], np.diff(at[own]) != 1)) if own.size else np.zeros(0, bool)
            heads = np.flatnonzero(breaks)
            runs, lengths = own[heads], np.diff(np.append(heads, len(own)))
            rest = order[head]  # the earliest of each group
            both = np.concatenate([rest, runs])
            settled = np.arange(len(both)) >= len(rest)
            key = np.where(settled, mix(at[both].astype(np.uint64) + doc[both].astype(np.uint64)), one[both])
            docs = doc[both]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.view(np.int64)),
                    pa.array(two[both].view(np.int64)),
                    pa.array(docs, mask=docs == _NO_ID),
                    pa.array(copy[both]),
                    pa.array(start[both].astype(np.int32)),
                    pa.array(np.concatenate([np.ones(len(rest), np.int32), lengths.astype(np.int32)])),
                    pa.array(settled),
                ],
                ["one", "two", "doc_id", "copy", "start", "length", "settled"],
            )

    found = texts.mapInArrow(search, "one long, two long, doc_id long, copy long, start int, length int, settled boolean")
    earliest = Window.partitionBy("one", "two", "settled").orderBy("doc_id", "copy", "start")
    return found.withColumn("place", F.rank().over(earliest)).where("settled or place > 1").select("doc_id", "copy", "start", "length")


def remove_repeats(docs: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id, n_words, n_removed, text``: the words that stay, joined by single spaces.

    A word goes if a window of ``size`` words covers it whose words also start
    earlier: in a document with a smaller id, or earlier in the same one. All
    windows are judged on the input. Texts of fewer words stay whole; a null
    text has no words. A null id is smaller than any other. Different texts that
    share an id, or have none, are documents of their own, in an order that a hash of the text
    gives. Rows with equal id and text are the same document given twice: they
    don't repeat each other, and the same words stay in each.
    """
    own_id, text = F.col(id_col).cast("long"), F.col(text_col).cast("string")
    texts = docs.select(own_id.alias("doc_id"), F.xxhash64(own_id).alias("spread"), F.xxhash64(text).alias("copy"), text.alias("text"))
    place = F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")
    runs = repeated_windows(texts, size).groupBy("doc_id", "copy").agg(F.collect_set(place).alias("runs")).toDF("own", "same", "runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, removed, kept = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = (text or "").encode().split()
                counts.append(len(words))
                if found.is_valid and words:
                    own = found.values.to_numpy()
                    edge = np.zeros(len(words) + 1, np.int64)
                    start = np.minimum(own >> 32, len(words))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, np.minimum(start + (own & 0xFFFFFFFF) + size - 1, len(words)), -1)
                    words = list(compress(words, (np.cumsum(edge[:-1]) == 0).tolist()))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"]
            )

    same = (F.col("same") == 0) | (F.col("same") == F.col("copy"))
    joined = texts.join(runs, F.col("doc_id").eqNullSafe(F.col("own")) & same, "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
