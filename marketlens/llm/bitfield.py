"""A bit per known hash, small enough for every task however many hashes there are."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST = 28  # at most 2**28 bits, 32 MB
_PART = 15  # Spark builds bitmaps of 2**15 bits


@dataclass
class BitField:
    """Tells which hashes may be known: always right where it says no, rarely wrong where it says yes."""

    field: np.ndarray
    bits: int

    @classmethod
    def of(cls, hashes: DataFrame) -> BitField:
        """The field of a table's only column, 64-bit hashes whose upper bits are even."""
        column = hashes.columns[0]
        bits = min(_MOST, max(_PART, (32 * hashes.count()).bit_length()))
        at = F.shiftrightunsigned(column, 64 - bits)
        within = at.bitwiseAND(F.lit((1 << _PART) - 1))
        rows = hashes.groupBy(F.shiftright(at, _PART).alias("part")).agg(F.bitmap_construct_agg(within).alias("bits"))
        field = np.zeros(1 << (bits - 3), np.uint8)
        size = 1 << (_PART - 3)
        for part, raw in rows.collect():  # at most 8192 rows of 4 KB
            field[part * size : (part + 1) * size] = np.frombuffer(raw, np.uint8)
        return cls(field, bits)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.bits)
        return (self.field[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
