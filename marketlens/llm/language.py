"""Language identification with n-gram filters that answer for all languages at once.

The filter is a set of Bloom filters laid side by side: position ``i`` holds one
bit per language, in as many 64-bit words as the languages need, so one look-up tells which languages know an n-gram. An n-gram
counts for a language if all its positions have the language's bit. A text's hits
are summed up per language, the hits that chance alone would give are taken off,
and the language with the largest share wins.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import mix, small_batches

UNKNOWN = "und"
_SEEDS = (0x51ED270B, 0x2545F491, 0x1B873593)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    points[[not unicodedata.category(chr(c)).startswith("L") for c in range(sys.maxunicode + 1)]] = 0x20
    return points


def letter_trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all three-character windows around a letter, and the index of each one's text.

    Letters are lower-cased; everything else counts as a space, and so does
    what lies before and after a text.
    """
    joined = "\n".join(["", *((t or "").lower() for t in texts), ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    clean = _letters()[points]
    middle = np.flatnonzero(clean[1:-1] != 0x20) + 1
    grams = clean[middle - 1].astype(np.uint64) << np.uint64(42) | clean[middle].astype(np.uint64) << np.uint64(21) | clean[middle + 1].astype(np.uint64)
    lengths = np.array([len((t or "").lower()) + 1 for t in texts], np.int64)
    return mix(grams), np.searchsorted(np.cumsum(lengths), middle, "right")


@dataclass
class NgramFilter:
    """``cells[i, j // 64]`` has bit ``j % 64`` set if an n-gram of language ``j`` falls there."""

    languages: list[str]
    cells: np.ndarray

    @cached_property
    def chances(self) -> list[float]:
        """How often an n-gram that no language has is found in each."""
        return [float(self.bit(self.cells, j).mean()) ** len(_SEEDS) for j in range(len(self.languages))]

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, members: np.ndarray, bits: int = 20) -> NgramFilter:
        """``grams[i]`` belongs to the language with index ``members[i]``; an n-gram may stand several times."""
        out = cls(languages, np.zeros((1 << bits, -(-len(languages) // 64)), np.uint64))
        for seed in _SEEDS:
            np.bitwise_or.at(out.cells, (out._at(grams, seed), members // 64), np.uint64(1) << (members % 64).astype(np.uint64))
        return out

    def bit(self, words: np.ndarray, language: int) -> np.ndarray:
        """A language's bit in each row of mask words."""
        return (words[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)

    def _at(self, grams: np.ndarray, seed: int) -> np.ndarray:
        return ((grams * np.uint64(2 * seed + 1)) >> np.uint64(65 - len(self.cells).bit_length())).astype(np.int64)

    def members(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of all languages that contain it."""
        out = self.cells[self._at(grams, _SEEDS[0])]
        for seed in _SEEDS[1:]:
            out = out & self.cells[self._at(grams, seed)]
        return out

    def shares(self, grams: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the share of n-grams it knows beyond chance, and the n-grams per text."""
        total, found = np.bincount(owners, minlength=texts), self.members(grams)
        out = np.zeros((texts, len(self.languages)))
        for j in range(len(self.languages)):
            hits = np.bincount(owners, self.bit(found, j), texts)
            chance = self.chances[j]
            out[:, j] = np.clip((hits / np.maximum(total, 1) - chance) / max(1 - chance, 1e-9), 0, 1)
        return out, total


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", most_texts: int = 5_000) -> NgramFilter:
    """Learn the filter from labelled texts.

    About ``most_texts`` different texts of each language are used, chosen by a hash of the text; that bound
    keeps training cheap however many labels there are, and a rare language is learned from all it has. An n-gram belongs to a
    language that uses it at least once in 50,000 n-grams and a third as often
    as the language that uses it most. That leaves at most 50,000 n-grams per
    language for the Spark driver. Rows without a text or language are left out.
    """
    labelled = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    # Different texts count, so that a text with very many copies doesn't crowd out the others.
    totals = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    counts = totals.orderBy(F.desc("rows"), "lang").collect()
    languages = [r.lang for r in counts]
    if not languages:
        return NgramFilter([], np.zeros((1 << 10, 0), np.uint64))
    shares = docs.sparkSession.createDataFrame([(r.lang, int(min(1.0, most_texts / r.texts) * (1 << 40))) for r in counts], "lang string, share long")
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share")
    # Copies share a hash, so all of a text's copies are chosen or none; one of them is enough.
    sample = labelled.join(F.broadcast(shares), "lang").where(chosen).groupBy("lang", F.xxhash64("text").alias("copy")).agg(F.max("text").alias("text")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, at = np.unique(np.array(batch.column(1).to_pylist(), object).astype(str), return_inverse=True)
            grams, owners = letter_trigrams(batch.column(0).to_pylist())
            for i, name in enumerate(names):
                own, times = np.unique(grams[at[owners] == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(own), pa.string()), pa.array(own.view(np.int64)), pa.array(times)], ["lang", "gram", "times"])

    grams = sample.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    totals = {r.lang: r.total for r in grams.groupBy("lang").agg(F.sum("times").alias("total")).collect()}
    if not totals:
        return NgramFilter.build(languages, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    rate = F.col("times") / F.element_at(F.create_map(*[F.lit(x) for pair in totals.items() for x in pair]), F.col("lang"))
    found = grams.withColumn("rate", rate).where("rate >= 2e-5").select("lang", "gram", "rate").toPandas()
    found = found[found["rate"] >= found.groupby("gram")["rate"].transform("max") / 3]
    members = found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    return NgramFilter.build(languages, found["gram"].to_numpy(np.int64).view(np.uint64), members)


def identify(docs: DataFrame, model: NgramFilter, text: Column | str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row ``doc_id, lang_pred, score``.

    The score is the winner's part of all languages' shares, from 0 to 1. A
    text that is null or has no letters is ``und`` with score 0. Without any
    known n-gram the most frequent language is predicted, with score 0; among
    equal shares the more frequent language wins. Rows that repeat an id are
    judged each on their own.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = known.value
        for batch in small_batches(batches):
            shares, total = own.shares(*letter_trigrams(batch.column(1).to_pylist()), batch.num_rows)
            names = np.full(batch.num_rows, UNKNOWN, object)
            score = np.zeros(batch.num_rows)
            if own.languages:
                best, some = shares.argmax(axis=1), total > 0
                names[some] = np.array(own.languages, object)[best[some]]
                score = np.where(some, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))], ["doc_id", "lang_pred", "score"])

    column = F.col(text) if isinstance(text, str) else text
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), column.alias("text")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
