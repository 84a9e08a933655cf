"""Exact token counts of every prefix of a text.

Byte-pair encoding has a property that allows dynamic programming over
prefixes: the encoding of a prefix is the encoding of a shorter prefix followed
by one last token, and which token that is can be told from the last token of
the shorter prefix alone. So the count at a prefix is the count at the shorter
one plus one. With the counts stored, "how many tokens has the first part" and
"how much of this text fits the budget" are look-ups; nothing is encoded again.

The counts equal those of the tokenizers library run on the prefix itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.encoding import Encoder
from marketlens.llm.words import small_batches

#: How byte-level vocabularies split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PrefixCounter(Encoder):
    """For each character of a text, by how much it changes the token count of what came so far."""

    kind = np.int16

    def _load(self, path: str) -> None:
        import regex

        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        letters = _byte_characters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        special = {x["content"] for x in content["added_tokens"]}
        self._tokens = {as_bytes(t): i for t, i in content["model"]["vocab"].items() if t not in special}
        names = content["model"]["vocab"]
        self._born = {i: -1 for i in self._tokens.values()}  # when a token's merge runs
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for time, pair in enumerate(content["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = names[left + right]
            self._merges[names[left], names[right]] = time
            if whole not in self._halves:
                self._born[whole], self._halves[whole] = time, (names[left], names[right])
        self._longest = max(map(len, self._tokens))
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._split, self._blanks = regex.compile(_SPLIT), regex.compile(r"\s{2,}")
        self._apart: dict[tuple[int, int], bool] = {}
        self._stands: dict[int, bool] = {}
        self._known: dict[bytes, tuple[int, int]] = {}  # last token and count of short prefixes of words

    def _survives(self, left: int, right: int, until: float, ends_left: bool = False) -> bool:
        """Whether no merge crosses the border of two tokens before time ``until``.

        The tokens are taken apart again, the youngest first. At each step the
        two parts at the border must not merge before one of them was taken up
        by its neighbour on the other side; equal merges run from left to right.
        """
        while True:
            met = self._merges.get((left, right))
            if met is not None and (met < until or met == until and not ends_left):
                return False
            a, b = self._born[left], self._born[right]
            if a < 0 and b < 0:
                return True
            ends_left = a > b
            if ends_left:
                until, left = a, self._halves[left][1]
            else:
                until, right = b, self._halves[right][0]

    def _follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can come after ``left`` in an encoding."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > 400_000:
                self._apart.clear()
            known = self._apart[left, right] = self._survives(left, right, float("inf"))
        return known

    def _reached(self, token: int) -> bool:
        """Whether the merges turn the token's bytes into the token."""
        if self._born[token] < 0:
            return True
        known = self._stands.get(token)
        if known is None:
            left, right = self._halves[token]
            known = self._stands[token] = self._reached(left) and self._reached(right) and self._meets(left, right)
        return known

    def _meets(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart until their own merge joins them."""
        a, b = self._born[left], self._born[right]
        if a < 0 and b < 0:
            return True
        if a > b:
            return self._survives(self._halves[left][1], right, a, True)
        return self._survives(left, self._halves[right][0], b)

    def _counts(self, word: bytes) -> list[int]:
        """Token counts of all prefixes of one pre-split word, in bytes, from the empty one on."""
        last, counts, tokens, known = [0], [0], self._tokens, self._known
        for end in range(1, len(word) + 1):
            if (found := known.get(word[:end])) is None:
                for start in range(max(0, end - self._longest), end):
                    token = tokens.get(word[start:end])
                    if token is not None and (self._follows(last[start], token) if start else self._reached(token)):
                        found = token, counts[start] + 1
                        break
                else:
                    raise ValueError(f"no token ends at byte {end} of {word!r}")
                if end <= 12:
                    if len(known) >= 300_000:
                        known.clear()
                    known[word[:end]] = found
            last.append(found[0])
            counts.append(found[1])
        return counts

    def _characters(self, word: str) -> list[int]:
        """Counts after each character."""
        raw = word.encode()
        counts = self._counts(raw)
        if len(raw) == len(word):
            return counts[1:]
        return [counts[i + 1] for i in range(len(raw)) if i + 1 == len(raw) or raw[i + 1] & 0xC0 != 0x80]

    def _plain(self, text: str) -> list[int]:
        """Counts after each character of a text without special tokens."""
        out: list[int] = []
        for word in self._split.findall(text):
            before = out[-1] if out else 0
            own = self._characters(word)
            if word in ("'re", "'ve", "'ll"):
                own[1] = 2  # cut short, the apostrophe and the letter are split
            out += [before + n for n in own]
        for run in self._blanks.finditer(text):
            # A prefix that ends in white space has all of it in one word.
            before = out[run.start() - 1] if run.start() else 0
            out[run.start() : run.end()] = [before + n for n in self._characters(run[0])]
        return out

    def _whole(self, text: str) -> list[int]:
        counts, before, last = [], 0, ""
        for i, part in enumerate(self._special.split(text) if self._special else [text]):
            if i % 2:
                # Until it is complete, a special token is ordinary text after what precedes it.
                own = self._plain(last + part)[len(last) :]
                counts += [before + n for n in own[:-1]] + [(counts[-1] if counts else 0) + 1]
            else:
                before, last = counts[-1] if counts else 0, part
                counts += [before + n for n in self._plain(part)]
        return [b - a for a, b in zip([0, *counts], counts)]

    def _new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = [self._whole(x) for x in pieces]
        return np.array([n for x in each for n in x], self.kind), np.array([len(x) for x in each], np.int64)


@lru_cache(maxsize=1)
def counter(path: str) -> PrefixCounter:
    """This Python worker's counter for a vocabulary."""
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, n_bytes, n_tokens, steps``.

    ``steps`` holds one little-endian 16-bit number per character: the change
    of the token count when the prefix grows by it. Sums over ``steps`` are the
    counts of all prefixes. A null text counts as empty and has no steps; rows
    that repeat an id are counted each on their own; a null id stays null.
    ``tokenizer`` is a byte-level vocabulary file of the tokenizers library.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            steps, bounds = counter(tokenizer).encode(batch.column(1))
            sums = np.concatenate(([0], np.cumsum(steps, dtype=np.int64)))
            raw, cuts = steps.astype("<i2").tobytes(), (2 * bounds).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.diff(sums[bounds])), pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["doc_id", "n_bytes", "n_tokens", "steps"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))

    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, steps binary")


def tokens_in(steps: bytes, characters: int) -> int:
    """How many tokens the first ``characters`` of a text have."""
    return int(np.frombuffer(steps, "<i2")[:characters].sum(dtype=np.int64))


def longest_within(steps: bytes, budget: int) -> int:
    """How many characters the longest prefix of at most ``budget`` tokens has."""
    counts = np.cumsum(np.frombuffer(steps, "<i2"), dtype=np.int64)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if fitting.size else 0
