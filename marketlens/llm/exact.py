"""Exact deduplication against an index of digests seen before.

The digests of an earlier delivery are kept in a minimal perfect hash: each of
``n`` distinct digests has a slot of its own among ``n``. A slot holds the full
digest and what is known of its group, so a lookup compares all 32 bytes and a
digest that was never seen is told apart. Members join the group in their slot;
the others form groups of their own.

The index is split into buckets by the digest's first bytes. New rows are summed
up per digest before they travel, so a text that makes up a third of the corpus
reaches its bucket as one row per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.words import mix

_SLOT = np.dtype([("digest", "S32"), ("keep", "<i8"), ("size", "<i8")])
_NO_ID = -(1 << 63)
_PER_BUCKET = 100_000


class PerfectHash:
    """A minimal perfect hash over distinct digests, each given as four 64-bit words.

    Level by level, keys that fall alone into a position of a bit field get
    it; the rest try the next level with another hash. A key's slot is the
    number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        self.before = [np.concatenate(([0], np.cumsum(x))) for x in levels]
        self.base = np.concatenate(([0], np.cumsum([x.sum() for x in levels]))).astype(np.int64)

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, level % 4] + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = cls._at(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for a key that was never added, some slot or -1."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = self._at(keys[left], level, len(bits))
            hit = bits[at]
            out[left[hit]] = self.base[level] + self.before[level][at[hit]]
            left = left[~hit]
        return out

    def dump(self) -> tuple[bytes, list[int]]:
        return b"".join(np.packbits(x).tobytes() for x in self.levels), [len(x) for x in self.levels]

    @classmethod
    def load(cls, bits: bytes, sizes: list[int]) -> PerfectHash:
        levels, at = [], 0
        for n in sizes:
            levels.append(np.unpackbits(np.frombuffer(bits, np.uint8, -(-n // 8), at), count=n).astype(bool))
            at += -(-n // 8)
        return cls(levels)


def _table(rows: pa.Table) -> np.ndarray:
    """Rows of (digest, keep_id, group_size) as slots."""
    out = np.zeros(rows.num_rows, _SLOT)
    raw = b"".join(rows["digest"].to_pylist())
    out["digest"] = np.frombuffer(raw, "S32") if raw else []
    out["keep"] = rows["keep_id"].fill_null(_NO_ID).to_numpy()
    out["size"] = rows["group_size"].to_numpy()
    return out


def _keys(slots: np.ndarray) -> np.ndarray:
    return np.frombuffer(slots["digest"].tobytes(), "<u8").reshape(-1, 4)


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Byte by byte; numpy's own comparison of byte strings overlooks zero bytes at the end."""
    width = (len(a), 32)
    return (np.frombuffer(a.tobytes(), np.uint8).reshape(width) == np.frombuffer(b.tobytes(), np.uint8).reshape(width)).all(axis=1)


def digest_groups(digests: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct digest: the largest id, the number of rows, and the bucket."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).withColumn(
        "bucket", F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(buckets)).cast("int")
    )


def build_index(groups: DataFrame) -> DataFrame:
    """The stored index: per bucket a perfect hash and its slots."""

    def build(rows: pa.Table) -> pa.Table:
        slots = _table(rows)
        table = PerfectHash.build(_keys(slots))
        ordered = np.zeros_like(slots)
        ordered[table.slots(_keys(slots))] = slots
        bits, sizes = table.dump()
        return pa.table({"bucket": pa.array([rows["bucket"][0].as_py()], pa.int32()), "bits": [bits], "sizes": pa.array([sizes], pa.list_(pa.int64())), "slots": [ordered.tobytes()]})

    return groups.groupBy("bucket").applyInArrow(build, "bucket int, bits binary, sizes array<long>, slots binary")


def merge_into_index(groups: DataFrame, index: DataFrame) -> DataFrame:
    """All groups after new rows meet the index: digest, keep_id, group_size, seen_before."""

    def look_up(new: pa.Table, old: pa.Table) -> pa.Table:
        fresh, known = _table(new), np.zeros(0, _SLOT)
        member = np.zeros(len(fresh), bool)
        if old.num_rows:
            known = np.frombuffer(old["slots"][0].as_py(), _SLOT).copy()
            at = PerfectHash.load(old["bits"][0].as_py(), old["sizes"][0].as_py()).slots(_keys(fresh))
            member = at >= 0
            member[member] = _same(known["digest"][at[member]], fresh["digest"][member])
            hit = at[member]
            known["keep"][hit] = np.maximum(known["keep"][hit], fresh["keep"][member])
            known["size"][hit] += fresh["size"][member]
        rows = np.concatenate([known, fresh[~member]])
        raw = rows["digest"].tobytes()
        return pa.table(
            {
                "digest": pa.array([raw[i : i + 32] for i in range(0, len(raw), 32)], pa.binary()),
                "keep_id": pa.array(rows["keep"], mask=rows["keep"] == _NO_ID),
                "group_size": pa.array(rows["size"]),
                "seen_before": pa.array(np.arange(len(rows)) < len(known)),
            }
        )

    return groups.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(look_up, "digest binary, keep_id long, group_size long, seen_before boolean")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark, for every row, which row of its group of equal texts stays: the one with the largest id.

    The older half of the ids is the earlier delivery that the index is built
    on; the newer half, and rows without an id, are looked up in it. Returns
    ``doc_id, digest, keep_id, group_size, kept``. A null text counts as empty.
    Rows that share text and id are one document: all of them are kept or none
    is. A group without any id keeps all its rows, with a null ``keep_id``.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digests = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest")), "digests")
    rows, low, high = digests.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    middle, buckets = (low or 0) + ((high or 0) - (low or 0)) // 2, -(-(rows or 1) // _PER_BUCKET)
    old = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    index = build_index(digest_groups(digests.where(old), buckets))
    groups = merge_into_index(digest_groups(digests.where(~old), buckets), index)
    repeated = groups.where("group_size > 1").select("digest", "keep_id", "group_size")
    joined = digests.join(repeated, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", "digest", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"))
