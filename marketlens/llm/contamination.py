"""Benchmark passages in documents, found with a prefix-filtered join.

Every benchmark item is cut into windows of consecutive words. A document holds
a window only if it holds every short run of words in it, so one run is enough to
look for: the rarest in the corpus, as it leads to the fewest places. Runs that
occur nowhere rule their window out at once. Three steps:

1. count the benchmark's short runs over all documents;
2. choose each window's rarest run, and find the places where those runs stand;
3. join places and windows on the run. The run's offset gives the only place
   where the window could start; there all its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.words import NON_ALPHANUMERIC, Words, find_words, shingle_hashes, small_batches, whole_shingles

_RUN = 4  # words of a short run; windows of fewer words are one run
_FIELD = 1 << 24  # bits of the filter that says which runs can matter


def benchmark_windows(benchmark: DataFrame, size: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, window, run, offset``: every window (its word hashes as bytes) with each of its short runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1 << 20):
            words = find_words(batch.column(1), NON_ALPHANUMERIC, lower=True)
            runs = {n: shingle_hashes(words, n).view(np.int64).tolist() for n in range(1, _RUN + 1)}
            raw, out = words.hashes.tobytes(), []
            for item, a, b in zip(batch.column(0).to_pylist(), words.bounds.tolist(), words.bounds[1:].tolist()):
                width = min(size, b - a)
                run = min(_RUN, width)
                for start in range(a, b - width + 1) if width else ():
                    window = raw[8 * start : 8 * (start + width)]
                    out += [(item, window, runs[run][start + i], i) for i in range(width - run + 1)]
            columns = list(zip(*out)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int64(), pa.int32()))], ["item_id", "window", "run", "offset"])

    items = benchmark.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).cast("string").alias("text"))
    return items.mapInArrow(cut, "item_id string, window binary, run long, offset int")


def _field(runs: DataFrame) -> np.ndarray:
    """A bit field of fixed size with a bit for each run; others may share it, and drop out in a join."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(_FIELD, bool)
        for batch in batches:
            bits[batch.column(0).to_numpy() & (_FIELD - 1)] = True
        at = np.flatnonzero(np.packbits(bits))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.packbits(bits)[at].astype(np.int32))], ["at", "bits"])

    out = np.zeros(_FIELD // 8, np.uint8)
    merged = runs.select("run").mapInArrow(mark, "at long, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    out[merged["at"].to_numpy(np.int64)] = merged["bits"].to_numpy(np.uint8)
    return np.unpackbits(out).astype(bool)


def _places(words: Words, field: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the runs that the field lets through, for each length of a run."""
    for n in range(1, _RUN + 1):
        runs = shingle_hashes(words, n).view(np.int64)
        at = np.flatnonzero(field[runs & (_FIELD - 1)] & whole_shingles(words, n))
        yield at, runs[at]


def _count_runs(texts: DataFrame, field: np.ndarray) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(field))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.unpackbits(shared.value).astype(bool)
        for batch in small_batches(batches):
            words = find_words(batch.column(0), NON_ALPHANUMERIC, lower=True)
            runs, times = np.unique(np.concatenate([r for _, r in _places(words, own)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(times)], ["run", "times"])

    return texts.select("text").mapInArrow(count, "run long, times long").groupBy("run").agg(F.sum("times").alias("times"))


def _find_runs(texts: DataFrame, field: np.ndarray, size: int) -> DataFrame:
    """Per document its number of words and the places of runs, each with the words around it."""
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(field))
    place = pa.struct([("run", pa.int64()), ("at", pa.int32()), ("around", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, row = np.unpackbits(shared.value).astype(bool), TaskContext.get().partitionId() << 40, 0
        for batch in small_batches(batches):
            words = find_words(batch.column(1), NON_ALPHANUMERIC, lower=True)
            places: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for at, runs in _places(words, own):
                owners = np.searchsorted(words.bounds, at, "right") - 1
                for i, p, run in zip(owners.tolist(), at.tolist(), runs.tolist()):
                    first, last = int(words.bounds[i]), int(words.bounds[i + 1])
                    low, high = max(first, p - size + 1), min(last, p + size)
                    around = bytes(8 * (low - p + size - 1)) + words.hashes[low:high].tobytes()
                    places[i].append({"run": run, "at": p - first, "around": around})
            yield pa.RecordBatch.from_arrays(
                [pa.array(part + row + np.arange(batch.num_rows)), batch.column(0), pa.array(words.counts), pa.array(places, pa.list_(place))], ["row", "doc_id", "n_words", "places"]
            )
            row += batch.num_rows

    return texts.mapInArrow(find, "row long, doc_id long, n_words long, places array<struct<run long, at int, around binary>>")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Per row ``doc_id, n_words, n_hit, item_ids``: words inside benchmark windows, and whose windows they are.

    A window is ``size`` consecutive words of an item, or all words of a shorter
    item. ``item_ids`` are strings in string order. A null or empty text has no
    words and no hits, and such an item no windows. Windows of an item without
    an id count as hits but add no id. Repeated items are listed each; rows that
    repeat a document's id are judged each on their own.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    windows = stored(benchmark_windows(benchmark, size, item_col), "benchmark-windows")
    times = _count_runs(texts, _field(windows))
    rarest = Window.partitionBy("window").orderBy("times", "run", "offset")
    prefix = windows.select("window", "run", "offset").distinct().join(times, "run")
    whole = F.count(F.lit(1)).over(Window.partitionBy("window")) == F.greatest(F.octet_length("window") / 8 - _RUN + 1, F.lit(1))
    prefix = prefix.select("*", whole.alias("whole"), F.row_number().over(rarest).alias("rank")).where("whole and rank = 1")
    prefix = stored(prefix.select("window", "run", "offset"), "window-prefixes")

    found = stored(_find_runs(texts, _field(prefix), size), "benchmark-places")
    places = found.where(F.size("places") > 0).select("row", F.inline("places"))
    words = F.octet_length("window")
    there = F.col("around").substr((F.lit(size - 1) - F.col("offset")) * 8 + 1, words) == F.col("window")
    hits = places.join(prefix, "run").where(there).select("row", (F.col("at") - F.col("offset")).alias("start"), (words / 8).cast("int").alias("width"), "window")

    # Add up the words under overlapping windows, from left to right.
    step = lambda acc, x: F.struct((acc.hit + F.greatest(F.lit(0), x.start + x.width - F.greatest(acc.upto, x.start))).alias("hit"), F.greatest(acc.upto, x.start + x.width).alias("upto"))
    spans = F.array_sort(F.collect_set(F.struct("start", "width")))
    covered = hits.groupBy("row").agg(spans.alias("spans")).select("row", F.aggregate("spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")), step).hit.cast("long").alias("n_hit"))
    owners = windows.select("window", "item_id").distinct()
    items = hits.select("row", "window").distinct().join(owners, "window").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (
        found.select("row", "doc_id", "n_words")
        .join(covered, "row", "left")
        .join(items, "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )
