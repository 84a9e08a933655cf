"""Token ids of whole texts, encoding each distinct stretch of text once.

Running a tokenizer over every text costs far more than reading it. Texts
repeat their words, so a task keeps the ids of the stretches it has met and
hands only new ones to the tokenizers library. A stretch begins at a space, at
a line break, or at a point or comma that follows a letter or digit. The
vocabularies used here never join characters across these borders, so the ids
of the stretches are those of the text. The exception is white space in a row:
a text that has it before a border is encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from marketlens.llm.words import span_hashes, text_bytes

_BLANK = np.isin(np.arange(256), [0x20, 0x0A])
_POINT = np.isin(np.arange(256), list(b",.;:!?"))
_ALNUM = np.array([chr(c).isalnum() and c < 0x80 for c in range(256)])
#: White space beyond ASCII that may stand before a space, as UTF-8 bytes in one number.
_WIDE_BLANKS = np.array(
    [int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Table:
    """A hash table from 64-bit keys to numbers that works on whole arrays."""

    def __init__(self, bits: int = 16) -> None:
        self.keys, self.values, self.used = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32), 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        out = np.full(len(keys), -1, np.int64)
        at, left = keys & mask, None
        while len(at):
            there, wanted = self.keys[at], keys if left is None else keys[left]
            hit = there == wanted
            where = np.flatnonzero(hit) if left is None else left[hit]
            out[where] = self.values[at[hit]]
            on = ~hit & (there != 0)
            left = np.flatnonzero(on) if left is None else left[on]
            at = (at[on] + np.uint64(1)) & mask
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store distinct new keys."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            old = self.keys != 0
            all_keys = np.concatenate([self.keys[old], keys])
            all_values = np.concatenate([self.values[old], values])
            self.__init__((4 * len(all_keys)).bit_length())
            keys, values = all_keys, all_values
        mask, at = np.uint64(len(self.keys) - 1), keys & np.uint64(len(self.keys) - 1)
        self.used += len(keys)
        while len(keys):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]
            mine = free & (self.keys[at] == keys)  # of keys that want one slot, the last one got it
            self.values[at[mine]] = values[mine]
            keys, values, at = keys[~mine], values[~mine], (at[~mine] + np.uint64(1)) & mask


class Encoder:
    """Encodes batches of texts as the tokenizers library does without added end tokens.

    ``most`` bounds how many stretches are remembered; then it starts anew.
    """

    kind = np.uint32

    def __init__(self, path: str, most: int = 1_000_000) -> None:
        self._load(path)
        self._most = most
        self._forget()

    def _load(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = min(self._tokenizer.get_added_tokens_decoder().items(), default=None)
        self._mark = (special[0], special[1].content) if special else None

    def _forget(self) -> None:
        self._table, self._size = _Table(), 0
        self._ids, self._begin, self._length = np.zeros(1 << 16, self.kind), np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after another, and how many each has."""
        if self._mark and not any(self._mark[1][:2] in x for x in pieces):
            # One call for all: a special token between the pieces keeps them apart.
            joined = self._mark[1].join([*pieces, ""])
            ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ids == self._mark[0])
            if len(ends) == len(pieces):
                return ids[ids != self._mark[0]], np.diff(ends, prepend=-1) - 1
        each = [self._whole(x) for x in pieces]
        return np.array([i for x in each for i in x], np.uint32), np.array([len(x) for x in each], np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        parts = [self._new(pieces[at : at + 512]) for at in range(0, len(pieces), 512)]
        ids, lengths = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        n, used = self._table.used, self._size
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while n + len(pieces) > len(self._begin):
            self._begin, self._length = (np.concatenate([x, np.zeros_like(x)]) for x in (self._begin, self._length))
        self._ids[used : used + len(ids)] = ids
        self._begin[n : n + len(pieces)] = used + np.cumsum(lengths) - lengths
        self._length[n : n + len(pieces)] = lengths
        self._size += len(ids)
        self._table.add(hashes, np.arange(n, n + len(pieces)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, one text after another, and each text's offset (one more at the end)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, self.kind), np.zeros(len(offsets), np.int64)
        if self._table.used > self._most:
            self._forget()
        cut = _BLANK[data]
        cut[1:] |= _POINT[data[1:]] & _ALNUM[data[:-1]]
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        bounds = np.searchsorted(starts, offsets)
        hashes = span_hashes(data, starts, ends) | np.uint64(1)
        found = self._table.find(hashes)
        if (missing := np.flatnonzero(found < 0)).size:
            new, first = np.unique(hashes[missing], return_index=True)
            raw = data.tobytes()
            self._learn(new, [raw[starts[i] : ends[i]].decode() for i in missing[first]])
            found[missing] = self._table.find(hashes[missing])
        lengths = self._length[found]
        upto = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        ids = self._ids[np.repeat(self._begin[found] - upto[:-1], lengths) + np.arange(upto[-1])]
        return self._mend(texts, data, starts, offsets, ids, upto[bounds])

    def _mend(self, texts: pa.Array, data: np.ndarray, starts: np.ndarray, offsets: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode those texts anew in which a border follows white space."""
        inner = starts[(starts > 0) & _BLANK[data[starts]]]
        before = data[inner - 1]
        blank = (before == 0x20) | ((before >= 0x09) & (before <= 0x0D))
        wide = np.flatnonzero(before >= 0x80)
        if wide.size:
            at = inner[wide]
            two = data[at - 2].astype(np.int64) << 8 | data[at - 1]
            three = data[np.maximum(at - 3, 0)].astype(np.int64) << 16 | two
            blank[wide] = np.isin(two, _WIDE_BLANKS) | np.isin(three, _WIDE_BLANKS)
        owners = np.unique(np.searchsorted(offsets, inner[blank], "right") - 1)
        if not owners.size:
            return ids, bounds
        parts, counts, at = [], np.diff(bounds), 0
        for i in owners.tolist():
            own = np.array(self._whole(texts[i].as_py()), self.kind)
            parts += [ids[at : bounds[i]], own]
            at, counts[i] = bounds[i + 1], len(own)
        return np.concatenate([*parts, ids[at:]]), np.concatenate(([0], np.cumsum(counts)))


@lru_cache(maxsize=1)
def encoder(path: str, most: int = 1_000_000) -> Encoder:
    """This Python worker's encoder for a vocabulary; later tasks find it warm."""
    return Encoder(path, most)
