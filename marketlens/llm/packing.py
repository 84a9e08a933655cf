"""Packing tokenised documents into training sequences by concatenating and cutting.

All documents form one long run of token ids, which is cut every ``length``
ids. Two passes place a document in that run without ordering the corpus:

1. Each task encodes its documents, each closed by the end token, and writes
   their ids with the number of ids before them in the same task.
2. The tasks' totals, one number each, are summed up in task order. Total so
   far plus offset in the task is the document's place in the run, and from it
   follow the sequences it touches and where in them its pieces lie.

Every sequence is full but the last, so no padding is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.encoding import encoder
from marketlens.llm.storage import stored
from marketlens.llm.words import small_batches

_BATCH = 2 << 20  # bytes of text or ids worked on at a time
_STRETCHES = 500_000  # that the encoder remembers; more are faster and take more memory
_PIECE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each document, and the new bounds."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def encoded_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ids (little-endian, two or four bytes each) and its place in its task's run."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, _BATCH):
            ids, bounds = with_end(*encoder(tokenizer, _STRETCHES).encode(batch.column(1)), end_id)
            wide = bool(len(ids)) and int(ids.max()) > 0xFFFF
            raw, step = ids.astype("<u4" if wide else "<u2").tobytes(), 4 if wide else 2
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(batch.num_rows, part, np.int32)),
                    batch.column(0),
                    pa.array(before + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    pa.array([raw[a * step : b * step] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary()),
                ],
                ["part", "doc_id", "before", "n_tokens", "ids"],
            )
            before += len(ids)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "part int, doc_id long, before long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: which ids of a document lie where in which sequence.

    ``start`` counts the document's ids before the piece, ``ids`` holds the
    piece's ids as little-endian 32-bit numbers, ``doc_tokens`` counts all ids
    of the document with its end token, and ``offset`` is the place in sequence
    ``sequence_id``. A null text counts as empty: its document is the end token
    alone. Rows that repeat an id are packed each on their own; a null id stays
    null. An empty table gives no pieces.
    """
    coded = stored(encoded_documents(docs, tokenizer, end_id, id_col, text_col), "packing")
    totals = dict(coded.groupBy("part").agg(F.sum("n_tokens")).collect())  # one number per task
    parts = sorted(totals)
    shift = dict(zip(parts, accumulate((totals[p] for p in parts), initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _BATCH):
            part, before, tokens = (batch.column(i).to_numpy() for i in (0, 2, 3))
            begin = before + np.array([shift[p] for p in part.tolist()], np.int64)
            first = begin // length
            pieces = (begin + tokens - 1) // length - first + 1
            doc = np.repeat(np.arange(len(pieces)), pieces)
            sequence = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[doc]
            low = np.maximum(sequence * length, begin[doc])
            high = np.minimum((sequence + 1) * length, begin[doc] + tokens[doc])
            raw, ids = batch.column(4).to_pylist(), []
            wide = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4").astype("<u4").tobytes() for x, n in zip(raw, tokens.tolist())]
            for d, a, b in zip(doc.tolist(), (low - begin[doc]).tolist(), (high - begin[doc]).tolist()):
                ids.append(wide[d][4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(doc)), pa.array(low - begin[doc]), pa.array(ids, pa.binary()), pa.array(tokens[doc]), pa.array(sequence), pa.array(low - sequence * length)],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return coded.mapInArrow(cut, _PIECE)
