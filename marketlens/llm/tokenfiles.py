"""Token ids in compact binary files, written in the order of document ids.

File layout, all numbers little-endian:

* header: magic ``TIDS``, then as 64-bit numbers how many documents, blocks and
  ids follow;
* documents: id and number of ids, 64 bits each (the smallest 64-bit number
  stands for a null id);
* blocks: for each 1024 ids, the byte where the block starts in the payload,
  its smallest id, the width of its packed values and the number of outliers;
* payload: per block the packed values, then the outliers.

A block is a patched frame of reference: its smallest id is taken off every id,
the rest is packed at the width that holds 90 of 100 values, and the few larger
ones are stored in full beside their position. The block starts let a reader
decode any range of ids without reading what lies before it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import encoder
from marketlens.llm.packing import with_end
from marketlens.llm.words import small_batches

BLOCK = 1024
_MAGIC = b"TIDS\0\0\0\0"
_DOC = np.dtype([("id", "<i8"), ("tokens", "<i8")])
_HEAD = np.dtype([("start", "<u8"), ("least", "<u4"), ("width", "u1"), ("outliers", "<u2")])
_OUTLIER = np.dtype([("at", "<u2"), ("value", "<u4")])
_NO_ID = -(1 << 63)


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Block table and payload of a run of 32-bit ids."""
    count = -(-len(ids) // BLOCK)
    heads = np.zeros(count, _HEAD)
    if not count:
        return heads, b""
    full = np.append(ids, np.full(count * BLOCK - len(ids), ids[-1], np.uint32)).reshape(count, BLOCK)
    heads["least"] = full.min(axis=1)
    rest = full - heads["least"][:, None]
    most = np.partition(rest, BLOCK * 9 // 10, axis=1)[:, BLOCK * 9 // 10].astype(np.int64)
    heads["width"] = width = np.ceil(np.log2(most + 1)).astype(np.uint8)
    outlier = rest >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    heads["outliers"] = outlier.sum(axis=1)
    packed: list[bytes] = [b""] * count
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        # The bits of each value, lowest first, one value after another.
        bits = np.unpackbits(rest[rows].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=w, bitorder="little")
        raw, size = np.packbits(bits, bitorder="little").tobytes(), w * BLOCK // 8
        for i, row in enumerate(rows.tolist()):
            packed[row] = raw[i * size : (i + 1) * size]
    row, at = np.nonzero(outlier)
    lists = np.zeros(len(row), _OUTLIER)
    lists["at"], lists["value"] = at, rest[row, at]
    raw, ends = lists.tobytes(), np.cumsum(heads["outliers"], dtype=np.int64) * _OUTLIER.itemsize
    parts = [x for p, a, b in zip(packed, [0, *ends[:-1].tolist()], ends.tolist()) for x in (p, raw[a:b])]
    sizes = width.astype(np.int64) * (BLOCK // 8) + heads["outliers"].astype(np.int64) * _OUTLIER.itemsize
    heads["start"] = np.cumsum(sizes) - sizes
    return heads, b"".join(parts)


def unpack_blocks(heads: np.ndarray, payload: np.ndarray) -> np.ndarray:
    """The ids of the given blocks; the last block of a file may hold padding at its end."""
    out = np.empty((len(heads), BLOCK), np.uint32)
    for w in np.unique(heads["width"]).tolist():
        rows = np.flatnonzero(heads["width"] == w)
        size = w * BLOCK // 8
        raw = payload[heads["start"][rows].astype(np.int64)[:, None] + np.arange(size)]
        bits = np.unpackbits(raw, axis=1, bitorder="little").reshape(-1, w) if w else np.zeros((len(rows) * BLOCK, 0), np.uint8)
        wide = np.packbits(bits, axis=1, bitorder="little") if w else np.zeros((len(bits), 0), np.uint8)
        values = np.zeros((len(wide), 4), np.uint8)
        values[:, : wide.shape[1]] = wide
        out[rows] = values.view("<u4").reshape(len(rows), BLOCK)
    counts = heads["outliers"].astype(np.int64)
    if total := int(counts.sum()):
        row = np.repeat(np.arange(len(heads)), counts)
        place = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = heads["start"].astype(np.int64) + heads["width"].astype(np.int64) * (BLOCK // 8)
        raw = payload[(begin[row] + place * _OUTLIER.itemsize)[:, None] + np.arange(_OUTLIER.itemsize)]
        lists = np.ascontiguousarray(raw).view(_OUTLIER).ravel()
        out[row, lists["at"]] = lists["value"]
    out += heads["least"][:, None]
    return out.ravel()


def file_bytes(doc_ids: np.ndarray, tokens: np.ndarray, ids: np.ndarray) -> bytes:
    """A whole file for documents with these ids."""
    docs = np.zeros(len(doc_ids), _DOC)
    docs["id"], docs["tokens"] = doc_ids, tokens
    heads, payload = pack_blocks(ids)
    return b"".join([_MAGIC, np.array([len(docs), len(heads), len(ids)], "<i8").tobytes(), docs.tobytes(), heads.tobytes(), payload])


class TokenFile:
    """Reads documents and ranges of ids from a file's bytes."""

    def __init__(self, raw: bytes) -> None:
        if raw[:8] != _MAGIC:
            raise ValueError("not a token file")
        docs, blocks, self.size = np.frombuffer(raw, "<i8", 3, 8).tolist()
        at = 32
        self.docs = np.frombuffer(raw, _DOC, docs, at)
        self.heads = np.frombuffer(raw, _HEAD, blocks, at := at + self.docs.nbytes)
        self.payload = np.frombuffer(raw, np.uint8, -1, at + self.heads.nbytes) if len(raw) > at + self.heads.nbytes else np.zeros(0, np.uint8)
        self.bounds = np.concatenate(([0], np.cumsum(self.docs["tokens"])))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only their blocks are decoded."""
        first = start // BLOCK
        return unpack_blocks(self.heads[first : -(-stop // BLOCK)], self.payload)[start - first * BLOCK : stop - first * BLOCK]


def _open_folder(folder: str):
    """File system and path of a folder given as a path or as a URI."""
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", file_tokens: int = 1 << 22) -> DataFrame:
    """Encode all documents and write their ids under ``folder``, in ascending order of id.

    A file closes after ``file_tokens`` ids or with its task. Every attempt
    writes under a name of its own, and the returned table ``file, part, place,
    tokens`` names the files of the attempts that counted, so a task that ran
    twice leaves no ids twice. It is stored beside them as Parquet. A null text
    counts as empty; null ids come first; rows that share an id lie side by side.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        part, names, kept = TaskContext.get().partitionId(), [], []

        def close() -> None:
            name = f"tokens-{part:06d}-{len(names):04d}-{uuid.uuid4().hex[:8]}.bin"
            ids = np.concatenate([k[2] for k in kept])
            store.create_dir(root, recursive=True)
            with store.open_output_stream(posixpath.join(root, name)) as out:
                out.write(file_bytes(np.concatenate([k[0] for k in kept]), np.concatenate([k[1] for k in kept]), ids))
            names.append((name, part, len(names), len(ids)))
            kept.clear()

        for batch in small_batches(batches):
            ids, bounds = with_end(*encoder(tokenizer).encode(batch.column(1)), end_id)
            kept.append((batch.column(0).fill_null(_NO_ID).to_numpy(), np.diff(bounds), ids))
            if sum(len(k[2]) for k in kept) >= file_tokens:
                close()
        if kept:
            close()
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "part", "place", "tokens"), x)) for x in names], pa.schema([("file", pa.string()), ("part", pa.int32()), ("place", pa.int32()), ("tokens", pa.int64())]))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = posixpath.join(folder, "manifest")
    ordered.mapInArrow(write, "file string, part int, place int, tokens long").write.parquet(manifest)
    return docs.sparkSession.read.parquet(manifest)


def _file_starts(files: DataFrame) -> DataFrame:
    """``file, start``: how many ids lie before each file of the manifest ``files``."""
    parts = files.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()  # one row per writing task
    firsts = list(zip([x.part for x in parts], accumulate((x.tokens for x in parts), initial=0)))
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    within = files.select("file", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("within"))
    parts_at = files.sparkSession.createDataFrame(firsts, "part int, first long")
    return within.join(parts_at, "part").select("file", (F.col("first") + F.col("within")).alias("start"))


def read_token_files(spark: SparkSession, folder: str, task_files: int = 16) -> DataFrame:
    """Per document ``doc_id, start, ids``: its ids as little-endian 32-bit numbers, and how many ids lie before it.

    File names are dealt to tasks, about ``task_files`` each unless that leaves cores idle, and
    each task opens its files itself. Only names are shuffled.
    """
    files = spark.read.schema("file string, part int, place int, tokens long").parquet(posixpath.join(folder, "manifest"))
    count = files.count()
    tasks = max(1, min(count, max(spark.sparkContext.defaultParallelism, -(-count // task_files))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        for name, start in (pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            with store.open_input_file(posixpath.join(root, name)) as stream:
                file = TokenFile(stream.read())
            step = max(1, -(-len(file.docs) * (1 << 21) // max(1, file.size)))
            for a in range(0, len(file.docs), step):
                own = file.bounds[a : a + step + 1]
                found = file.ids(int(own[0]), int(own[-1])).astype("<u4").tobytes()
                cuts = (4 * (own - own[0])).tolist()
                names = file.docs["id"][a : a + step]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, mask=names == _NO_ID), pa.array(start + own[:-1]), pa.array([found[x:y] for x, y in zip(cuts, cuts[1:])], pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return _file_starts(files).repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, ids binary")
