"""Common phrases, ranked by how firmly their words hold together.

Every phrase of up to four words is counted exactly, per language. A phrase is
a row of word ids. An invertible permutation turns the row into a key that is
spread evenly, however common its first word is; the key's upper bits (the
quotient) name a block, and the rest (the remainder) with the other words is
stored there beside its count. So a block is a sorted list of short entries from
which the phrase can be read back, and nothing is lost to collisions:

1. Each task counts its own phrases in such a filter.
2. The blocks of one quotient meet in one task, which merges the sorted lists.

A phrase can't be more common than its parts. Lengths are therefore counted one
after another, and a phrase is only looked at if both its shorter parts reached
the least count. A bit field with one bit per common part tells that. It may take
a rare part for a common one, which costs a count and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.bitfield import BitField
from marketlens.llm.storage import stored
from marketlens.llm.words import find_words, mix, small_batches, span_hashes, text_bytes, unmix

#: A phrase never reaches over one of these marks or a line break.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
_STEP = 0xD6E8FEB86659FD93  # odd, so multiplying by it can be undone
_BATCH = 4 << 20  # bytes of text counted at a time
_HELD = 1 << 20  # phrases a task holds before it passes them on


def _fold(rest: list[np.ndarray], size: int) -> np.ndarray | np.uint64:
    """What a phrase's later words add to its key."""
    out = np.uint64(size)
    for ids in rest:
        out = (out + ids) * np.uint64(_STEP)
    return out


def phrase_keys(words: list[np.ndarray]) -> np.ndarray:
    """The permuted keys of phrases, given the ids of their first words, second words and so on."""
    return mix(words[0] + _fold(words[1:], len(words)))


@dataclass
class PhraseFilter:
    """Counts of phrases of one length, sorted by key; ``rest`` holds the ids of all words but the first."""

    keys: np.ndarray
    rest: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, parts: list[PhraseFilter]) -> PhraseFilter:
        """One filter with the counts of all ``parts`` summed up."""
        keys, rest, counts = (np.concatenate([getattr(p, name) for p in parts]) for name in ("keys", "rest", "counts"))
        if not len(keys):
            return cls(keys, rest, counts)
        order = np.argsort(keys, kind="stable")  # merges runs that are in order already
        alike = keys[order[1:]] == keys[order[:-1]]
        equal = alike & (rest[order[1:]] == rest[order[:-1]]).all(axis=1)
        if (alike & ~equal).any():  # different phrases under one key
            order = np.lexsort((*rest.T, keys))
            equal = (keys[order[1:]] == keys[order[:-1]]) & (rest[order[1:]] == rest[order[:-1]]).all(axis=1)
        heads = np.flatnonzero(np.concatenate(([True], ~equal)))
        return cls(keys[order[heads]], rest[order[heads]], np.add.reduceat(counts[order], heads))

    def words(self) -> list[np.ndarray]:
        """The word ids of all phrases: the permutation undone."""
        rest = list(self.rest.T)
        return [unmix(self.keys) - _fold(rest, len(rest) + 1), *rest]

    def blocks(self, bits: int) -> pa.RecordBatch:
        """One row per quotient of ``bits`` bits, with the bytes of its remainders, words and counts."""
        short = 8 - bits // 8  # whole bytes that the quotient tells need no storing
        quotients, first = np.unique(self.keys >> np.uint64(64 - bits), return_index=True)
        spans = list(zip(first.tolist(), [*first[1:].tolist(), len(self.keys)]))
        keys = self.keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :short]
        counts = self.counts.astype("<i8" if len(self.counts) and self.counts.max() >> 31 else "<i4")
        columns = [pa.array([values[a:b].tobytes() for a, b in spans], pa.binary()) for values in (keys, self.rest, counts)]
        return pa.RecordBatch.from_arrays([pa.array(quotients.astype(np.int64)), *columns], ["quotient", "remainders", "words", "counts"])

    @classmethod
    def from_block(cls, bits: int, size: int, quotient: int, remainders: bytes, words: bytes, counts: bytes) -> PhraseFilter:
        short = 8 - bits // 8
        raw = np.zeros((len(remainders) // short, 8), np.uint8)
        raw[:, :short] = np.frombuffer(remainders, np.uint8).reshape(-1, short)
        low = raw.view("<u8").ravel() & np.uint64((1 << (64 - bits)) - 1)
        kind = "<i4" if len(counts) == 4 * len(raw) else "<i8"
        return cls(low | np.uint64(quotient << (64 - bits)), np.frombuffer(words, np.uint64).reshape(-1, size - 1), np.frombuffer(counts, kind).astype(np.int64))


def _text_words(batch: pa.RecordBatch):
    """The words of a batch of (text, language), the id of each and how many words its piece has from there on."""
    words = find_words(batch.column(0), PIECE_ENDS + b" \t", lower=True)
    data, offsets = text_bytes(batch.column(1))
    owners = words.owners()
    # Mixed once more, so that the word "en" in Spanish isn't the word "es" in English.
    ids = mix(words.hashes ^ mix(span_hashes(data, offsets[:-1], offsets[1:]))[owners])
    piece = np.concatenate(([0], np.cumsum(_ENDS[words.data])))[words.starts] + owners
    room = np.searchsorted(piece, piece, "right") - np.arange(len(piece))
    return words, ids, room


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, id, key, n`` for every word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _BATCH):
            words, ids, _ = _text_words(batch)
            found, first, times = np.unique(ids, return_index=True, return_counts=True)
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
            raw = words.data.tobytes()
            langs = batch.column(1).take(pa.array(words.owners()[first]))
            names = pa.array([raw[a:b] for a, b in spans], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([langs, names, *(pa.array(x.view(np.int64)) for x in (found, phrase_keys([found]))), pa.array(times)], ["lang", "word", "id", "key", "n"])

    return texts.mapInArrow(count, "lang string, word string, id long, key long, n long").groupBy("lang", "word", "id", "key").agg(F.sum("n").alias("n"))


def _frequent(texts: DataFrame, size: int, shorter: DataFrame, least: int, bits: int) -> DataFrame:
    """Phrases of ``size`` words that stand ``least`` times or more, with the keys of their parts.

    ``shorter`` has the keys of all common phrases with one word less.
    """
    known = texts.sparkSession.sparkContext.broadcast(BitField.of(shorter.select("key")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[PhraseFilter] = []
        for batch in small_batches(batches, _BATCH):
            _, ids, room = _text_words(batch)
            if len(ids) < size:
                continue
            part = np.zeros(len(ids) + 1, bool)
            ends = len(ids) - size + 2
            part[:ends] = known.value.has(phrase_keys([ids[i : i + ends] for i in range(size - 1)]))
            at = np.flatnonzero((room >= size) & part[:-1] & part[1:])
            words = [ids[at + i] for i in range(size)]
            held.append(PhraseFilter(phrase_keys(words), np.stack(words[1:], axis=1), np.ones(len(at), np.int64)))
            held = [PhraseFilter.merged(held)]
            if len(held[0].keys) > _HELD:
                yield held.pop().blocks(bits)
        if held:
            yield held[0].blocks(bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(parts: list[PhraseFilter]) -> pa.RecordBatch:
            total = PhraseFilter.merged(parts)
            often = total.counts >= least
            return _described(PhraseFilter(total.keys[often], total.rest[often], total.counts[often]))

        now, parts = None, []
        for batch in batches:
            for quotient, *raw in zip(*(c.to_pylist() for c in batch.columns)):
                if quotient != now and parts:
                    yield finish(parts)
                    parts = []
                now = quotient
                parts.append(PhraseFilter.from_block(bits, size, quotient, *raw))
        if parts:
            yield finish(parts)

    blocks = texts.mapInArrow(count, "quotient long, remainders binary, words binary, counts binary")
    together = blocks.repartition(max(8, 1 << (bits - 2)), "quotient").sortWithinPartitions("quotient")
    return together.mapInArrow(merge, "key long, n long, words array<long>, firsts array<long>, seconds array<long>, inner array<long>")


def _described(found: PhraseFilter) -> pa.RecordBatch:
    """Each phrase with its words, the keys of both sides of every cut, and of all shorter phrases in it."""
    words = found.words()
    size = len(words)
    columns = [
        words,
        [phrase_keys(words[:k]) for k in range(1, size)],
        [phrase_keys(words[k:]) for k in range(1, size)],
        [phrase_keys(words[a : a + k]) for k in range(2, size) for a in range(size - k + 1)],
    ]

    def lists(values: list[np.ndarray]) -> pa.Array:
        flat = np.stack(values, axis=1).ravel() if values else np.zeros(0, np.uint64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found.keys) + 1) * len(values), pa.int32()), pa.array(flat.view(np.int64)))

    return pa.RecordBatch.from_arrays(
        [pa.array(found.keys.view(np.int64)), pa.array(found.counts), *map(lists, columns)], ["key", "n", "words", "firsts", "seconds", "inner"]
    )


def _scored(phrases: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """``key, first, second, score`` of each phrase at the cut that leaves it weakest.

    ``counts`` has ``key, n`` of every part. The score needs products beyond 64 bits, so it is
    computed in decimals.
    """
    sides = F.transform("firsts", lambda key, i: F.struct((i + 1).alias("cut"), F.lit(True).alias("before"), key.alias("part")))
    others = F.transform("seconds", lambda key, i: F.struct((i + 1).alias("cut"), F.lit(False).alias("before"), key.alias("part")))
    parts = phrases.select("key", "n", F.inline(F.concat(sides, others)))
    met = parts.join(counts.select(F.col("key").alias("part"), F.col("n").alias("own")), "part")
    totals = [
        F.sum(F.when((F.col("cut") == cut) & (F.col("before") == before), F.col("own"))).alias(f"{name}{cut}")
        for cut in range(1, longest)
        for before, name in ((True, "first"), (False, "second"))
    ]
    cuts = []
    for cut in range(1, longest):
        first, second = F.col(f"first{cut}"), F.col(f"second{cut}")
        product = F.col("n").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(8,0)")
        score = F.call_function("div", product, first.cast("decimal(20,0)") + second.cast("decimal(20,0)"))
        cuts.append(F.when(first.isNotNull(), F.struct(score.alias("score"), F.lit(cut).alias("cut"), first.alias("first"), second.alias("second"))))
    weakest = F.array_min(F.array_compact(F.array(*cuts)))
    return met.groupBy("key", "n").agg(*totals).select("key", weakest.alias("weakest")).select("key", "weakest.first", "weakest.second", "weakest.score")


def common_phrases(
    docs: DataFrame,
    longest: int = 4,
    least: int = 30,
    most: int = 2000,
    absorbed: int = 80,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``most`` firmest phrases of every language: ``lang, rank, phrase, together, first, second, words, score``.

    A phrase has 2 to ``longest`` words, stands ``together`` at least ``least`` times
    within one piece of text, and is cut where that leaves it weakest: its score
    is 2,000,000 * together / (first + second), rounded down, with the counts of what
    stands before and after the cut. A phrase goes if a longer one holds it and has
    ``absorbed`` percent of its count or more. ``words`` counts all words of the
    language. A null language is ``und``; null and empty texts hold no
    words. Repeated rows count each time. Equal scores are ordered by count, then
    by phrase.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(40, max(5, (volume >> 22).bit_length()))
    vocabulary = stored(word_counts(texts), "word-counts")
    counts = shorter = vocabulary.where(F.col("n") >= least).select("key", "n")
    found = []
    for size in range(2, longest + 1):
        found.append(stored(_frequent(texts, size, shorter, least, bits), "phrases"))
        shorter = found[-1].select("key", "n")
        counts = counts.unionByName(shorter)
    phrases = found[0]
    for longer in found[1:]:
        phrases = phrases.unionByName(longer)

    holders = phrases.select(F.explode("inner").alias("key"), "n").groupBy("key").agg(F.max("n").alias("holder"))
    whole = phrases.join(holders, "key", "left").where(F.col("holder").isNull() | (100 * F.col("holder") < absorbed * F.col("n")))
    languages = vocabulary.groupBy("lang").agg(F.sum("n").alias("words"))
    names = vocabulary.where(F.col("n") >= least).select("id", "lang", "word")

    strong = whole.join(_scored(whole, counts, longest), "key").withColumn("id", F.element_at("words", 1)).join(names.drop("word"), "id")
    order = [F.desc("score"), F.desc("n")]
    # Phrases that tie for the last place go on until their text decides.
    leading = strong.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= most)
    leading = stored(leading.select("key", "lang", "words", "n", "first", "second", "score"), "leading-phrases")
    spelt = leading.select("key", F.posexplode("words").alias("at", "id")).join(names.drop("lang"), "id").groupBy("key")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    named = leading.drop("words").join(spelt.agg(phrase.alias("phrase")), "key").join(languages, "lang")
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", F.col("n").alias("together"), "first", "second", "words", "score")
