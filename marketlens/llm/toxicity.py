"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as insults, with a weight learned from labelled documents, or as
threats, targets, negations and verbs of reporting, which are given as lists. A
composition of one transducer for each of these (see :mod:`marketlens.llm.clauses`) then
weighs the insults and threats of a clause, which is what lies between two
punctuation marks. A document's score is the chance that
at least one of its matched clauses is toxic, times the chance that a text of its
length has so many matches because it is toxic: a long clean text has some by accident.

Insults are learned as stems, because languages inflect them. Copies and near
copies of a text are one piece of evidence, however many there are: otherwise
the ordinary words of a text that is often repeated would pass for insults.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bitfield import BitField
from marketlens.llm.clauses import INSULT, NEGATION, REPORT, TARGET, THREAT, clause_weight
from marketlens.llm.storage import stored
from marketlens.llm.words import NON_ALPHANUMERIC, HashSet, Words, find_words, mix, shingle_hashes, small_batches, span_hashes, whole_shingles

_STEMS = range(4, 11)  # lengths in bytes; a whole word counts as a stem of its own
_WHOLE = 0
_HASHES = 32  # of a text's signature
_BATCH = 4 << 20  # bytes of text worked on at a time
_ALIKE = 0.4  # share of equal hashes from which texts are near copies
#: How evenly matches are spread over clean and over toxic texts (shapes of gamma
#: distributions). Accidents depend on language and subject, so they vary more.
_CLEAN_SHAPE, _TOXIC_SHAPE = 0.5, 2.0

#: English, German, French and Spanish words of the classes that aren't learned.
WORDS = {
    THREAT: "kill hurt stab shoot töten umbringen tuer frapper matar golpear",
    TARGET: "you your he she they him her them are is du ihr er sie bist sind tu vous il elle es est tú usted ellos eres",
    NEGATION: "not never no isn aren nicht kein keine nie pas jamais nunca",
    REPORT: "said says called quoted reported wrote sagte nannte schrieb dit appelé dijo llamó",
}

_CLAUSE_END = np.isin(np.arange(256), list(b".,;:!?\n"))


@dataclass
class Grammar:
    """Insult stems with their weights, by stem length (0: whole words), and how often clauses match.

    ``words`` lists threats, targets, negations and verbs of reporting.

    The rates are matched clauses per word of clean and of toxic texts, and
    ``share`` is the share of toxic texts. The values here hold until labels
    tell better ones.
    """

    stems: dict[int, dict[int, float]] = field(default_factory=dict)
    names: dict[str, float] = field(default_factory=dict)
    words: dict[int, str] = field(default_factory=lambda: WORDS)
    clean_rate: float = 1 / 20_000
    toxic_rate: float = 1 / 50
    share: float = 0.1

    def chance_toxic(self, matches: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The chance that texts with so many matched clauses among so many words are toxic."""
        odds = np.full(len(words), math.log(self.share / (1 - self.share)))
        for sign, rate, shape in ((1, self.toxic_rate, _TOXIC_SHAPE), (-1, self.clean_rate, _CLEAN_SHAPE)):
            # Negative binomial: Poisson counts whose rate varies from text to text.
            mean = np.maximum(words, 1) * rate
            ways = np.array([math.lgamma(k + shape) - math.lgamma(shape) for k in matches.tolist()])
            odds += sign * (ways + shape * np.log(shape / (shape + mean)) + matches * np.log(mean / (shape + mean)))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))

    def weights(self, words: Words) -> np.ndarray:
        """The weight of each word as an insult, 0 for most."""
        out = np.zeros(len(words.hashes))
        for length, known in self.stems.items():
            some, hashes = stem_hashes(words, length)
            hit, at = HashSet(np.array(list(known), np.uint64)).find(hashes)
            values = np.array([known[k] for k in sorted(known)])
            out[some[hit]] = np.maximum(out[some[hit]], values[at])
        return out


def stem_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that have a stem of ``length`` bytes, and its hashes."""
    if length == _WHOLE:
        return np.arange(len(words.hashes)), words.hashes
    some = np.flatnonzero(words.ends - words.starts >= length)
    starts = words.starts[some]
    return some, span_hashes(words.data, starts, starts + length)


def _classes(words: dict[int, str]) -> tuple[HashSet, np.ndarray]:
    """Hashes of the words whose classes are given, and their classes."""
    found = {h: kind for kind, text in words.items() for h in find_words(pa.array([text]), NON_ALPHANUMERIC, lower=True).hashes.tolist()}
    keys = HashSet(np.array(list(found), np.uint64))
    return keys, np.array([found[k] for k in keys.keys.tolist()], np.int64)


def _signatures(texts: pa.Array) -> np.ndarray:
    """MinHash signatures of the word pairs of each text; those of two texts agree as far as their pairs do."""
    words = find_words(texts, NON_ALPHANUMERIC, lower=True)
    pairs = np.where(whole_shingles(words, 2), shingle_hashes(words, 2), words.hashes)
    out = np.zeros((len(texts), _HASHES), np.uint64)
    some = np.flatnonzero(words.counts)
    if some.size:
        for i, odd in enumerate(mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)):
            out[some, i] = np.minimum.reduceat(mix(pairs * odd), words.bounds[some])
    return out


def near_copies(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each text the first one that it is a near copy of, perhaps through others, among those of its label."""
    links = []
    for i in range(0, _HASHES, 2):
        order = np.lexsort((signatures[:, i + 1], signatures[:, i], labels))
        a, b = order[:-1], order[1:]
        near = (labels[a] == labels[b]) & (signatures[a, i] == signatures[b, i]) & (signatures[a, i + 1] == signatures[b, i + 1])
        a, b = a[near], b[near]
        alike = (signatures[a] == signatures[b]).mean(axis=1) >= _ALIKE
        links.append((a[alike], b[alike]))
    a, b = (np.concatenate(x) for x in zip(*links))
    first, before = np.arange(len(labels)), None
    while not np.array_equal(first, before):
        before, least = first.copy(), np.minimum(first[a], first[b])
        # The texts met so far take the smaller one too, so that long chains close fast.
        for at in (first[a], first[b], a, b):
            np.minimum.at(first, at, least)
        first = first[first]
    return first


def _grouped(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """``rows`` with a ``family``, the first row of a group of near copies (null without any); toxic groups and all groups."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _BATCH):
            raw = [x.tobytes() for x in _signatures(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(raw, pa.binary())], ["row", "toxic", "signature"])

    found = rows.select("row", "toxic", "text").mapInArrow(sign, "row long, toxic int, signature binary").orderBy("row").toArrow()
    row, labels = found["row"].to_numpy(), found["toxic"].to_numpy()
    first = near_copies(np.frombuffer(b"".join(found["signature"].to_pylist()), np.uint64).reshape(-1, _HASHES), labels)
    heads, sizes = np.unique(first, return_counts=True)
    shared = np.isin(first, heads[sizes > 1])
    families = rows.sparkSession.createDataFrame(list(zip(row[shared].tolist(), row[first[shared]].tolist())), "row long, family long")
    return rows.join(F.broadcast(families), "row", "left"), int(labels[heads].sum()), len(heads)


def _sums(frame: DataFrame, most_toxic: bool, known: Broadcast | None) -> DataFrame:
    """In how many groups of near copies of each label a stem occurs; with ``known``, a field of stems, of few others only, and with their text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _BATCH):
            words = find_words(batch.column(0), NON_ALPHANUMERIC, lower=True)
            label, owners = batch.column(1).to_numpy(), words.owners()
            # Texts without near copies are summed up here; of the others, each family's stems go on.
            family = batch.column(2).fill_null(-1).to_numpy()
            for length in (_WHOLE, *_STEMS):
                some, hashes = stem_hashes(words, length)
                if known is not None:
                    keep = np.flatnonzero(known.value.has(hashes))
                    some, hashes = some[keep], hashes[keep]
                order = np.lexsort((owners[some], hashes))
                some, hashes = some[order], hashes[order]
                fresh = np.ones(len(some), bool)  # once per document
                fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[some[1:]] != owners[some[:-1]])
                some, hashes = some[fresh], hashes[fresh]
                groups = family[owners[some]]
                order = np.lexsort((groups, hashes))
                some, hashes, groups = some[order], hashes[order], groups[order]
                head = np.ones(len(some), bool)
                head[1:] = (hashes[1:] != hashes[:-1]) | (groups[1:] != groups[:-1])
                first, at = np.flatnonzero(head), np.cumsum(head) - 1
                stems, groups = hashes[first], groups[first]
                toxic = np.bincount(at, label[owners[some]], len(stems)).astype(np.int64)
                clean = np.bincount(at, minlength=len(stems)) - toxic
                names = [None] * len(stems)
                if known is not None:
                    spans = zip(words.starts[some[first]].tolist(), words.ends[some[first]].tolist())
                    names = [words.data[a : a + length if length else b].tobytes().decode(errors="replace") for a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(stems), length, np.int32)), pa.array(stems.view(np.int64)), pa.array(groups), pa.array(names, pa.string()), pa.array(toxic), pa.array(clean)],
                    ["length", "stem", "family", "name", "toxic", "clean"],
                )

    def found(rows: DataFrame) -> DataFrame:
        return rows.select("text", "toxic", "family").mapInArrow(count, "length int, stem long, family long, name string, toxic long, clean long")

    rows = frame.where("toxic = 1") if most_toxic else frame
    copied = found(rows.where("family is not null")).groupBy("length", "stem", "family").agg(
        F.max("name").alias("name"), F.max(F.least("toxic", F.lit(1))).alias("toxic"), F.max(F.least("clean", F.lit(1))).alias("clean")
    )
    both = found(rows.where("family is null")).unionByName(copied)
    return both.groupBy("length", "stem").agg(F.max("name").alias("name"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_rows: int = 20_000, words: dict[int, str] = WORDS) -> Grammar:
    """Learn insult stems from documents labelled 0 or 1.

    At most ``most_rows`` labels are used, chosen by a hash of the id; so few
    can be sent to every task, and no text travels to meet its label. A stem is
    taken if at least 0.9 of the documents it occurs in are toxic, near copies
    counted as one, and if it
    occurs in so many that chance is no explanation, given how many stems there
    are to choose from. ``words`` gives the threats, targets, negations and verbs of reporting.
    Rows with a null text, id or label are left out; of several labels for one
    id the larger counts.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    sample = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    rows = stored(texts.join(F.broadcast(sample), "doc_id").select(F.monotonically_increasing_id().alias("row"), "text", "toxic"), "labelled-texts")
    rows, toxic, total = _grouped(rows)
    if not toxic or toxic == total:
        return Grammar(words=words)
    base = toxic / total
    least = max(3, math.ceil(math.log(1e6) / -math.log(base)))
    often = stored(_sums(rows, True, None).where(F.col("toxic") >= least).select("stem"), "frequent-stems")
    known = docs.sparkSession.sparkContext.broadcast(BitField.of(often))
    grammar = Grammar(words=words)
    # Only stems that pass as insults leave the cluster; the candidates are as many as they are.
    found = _sums(rows, False, known).where(f"toxic >= {least} and toxic >= 9 * clean").collect()
    for r in found:
        weight = (r.toxic + 0.5) / (r.toxic + r.clean + 1)
        grammar.stems.setdefault(r.length, {})[r.stem % (1 << 64)] = weight
        grammar.names[r.name + ("" if r.length == _WHOLE else "…")] = weight
    seen = {r.toxic: r for r in _matches(rows.where("family is null or family = row"), grammar).collect()}
    grammar.clean_rate, grammar.toxic_rate = ((seen[x].clauses + 1) / (seen[x].words + 1) for x in (0, 1))
    grammar.toxic_rate = max(grammar.toxic_rate, grammar.clean_rate)
    grammar.share = base
    return grammar


def _matches(rows: DataFrame, grammar: Grammar) -> DataFrame:
    """Matched clauses and words of all texts of each label."""
    shared = rows.sparkSession.sparkContext.broadcast(grammar)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _BATCH):
            words = find_words(batch.column(0), NON_ALPHANUMERIC, lower=True)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(_clauses(words, shared.value)[1]), pa.array(words.counts)], ["toxic", "clauses", "words"])

    found = rows.select("text", "toxic").mapInArrow(count, "toxic int, clauses long, words long")
    return found.groupBy("toxic").agg(F.sum("clauses").alias("clauses"), F.sum("words").alias("words"))


def _judge(texts: pa.Array, grammar: Grammar) -> tuple[np.ndarray, np.ndarray]:
    """Score and number of matched clauses of each text."""
    words = find_words(texts, NON_ALPHANUMERIC, lower=True)
    some, count = _clauses(words, grammar)
    return some * grammar.chance_toxic(count, words.counts), count


def _clauses(words: Words, grammar: Grammar) -> tuple[np.ndarray, np.ndarray]:
    """For each text the chance that one of its matched clauses is toxic, and their number."""
    fixed, kinds = _classes(grammar.words)
    weight, owners = grammar.weights(words), words.owners()
    kind = np.zeros(len(owners), np.int64)
    some, at = fixed.find(words.hashes)
    kind[some] = kinds[at]
    kind[weight > 0] = INSULT
    # Words share a clause if no mark lies between them and they share a text.
    marks = np.concatenate(([0], np.cumsum(_CLAUSE_END[words.data])))
    clause = marks[words.starts] + owners
    clean, count = np.ones(len(words.counts)), np.zeros(len(words.counts), np.int64)
    for c in np.unique(clause[(kind == INSULT) | (kind == THREAT)]):
        a, b = np.searchsorted(clause, [c, c + 1])
        if found := clause_weight(list(zip(kind[a:b].tolist(), weight[a:b].tolist()))):
            clean[owners[a]] *= 1 - found
            count[owners[a]] += 1
    return 1 - clean, count


def score(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id, score, clauses``: the score from 0 to 1 and how many clauses matched.

    A text without a match scores 0, and so does a null or empty one. Rows that
    repeat an id are judged each on their own; a null id stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _BATCH):
            scores, count = _judge(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(count)], ["doc_id", "score", "clauses"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(judge, "doc_id long, score double, clauses long")


def reject_toxic(docs: DataFrame, grammar: Grammar, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    scored = docs.sparkSession.sparkContext.broadcast(grammar)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _BATCH):
            yield batch.filter(pa.array(_judge(batch.column(place), scored.value)[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)
