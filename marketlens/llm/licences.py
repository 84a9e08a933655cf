"""Licence notices found with one suffix automaton over all known wordings.

The automaton of the licences' words knows every run of words that occurs in any
wording. Reading a document through it gives its matching statistics: at each
word, the longest run ending there that some licence contains. Runs of a few
words or more are placed in the licences they come from, and those that follow
one another in both texts are chained, so a notice is found although words were
added, changed or left out. The share of a licence's words that the best chain
covers tells how much of it is there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import licence_texts
from marketlens.llm.words import NON_ALPHANUMERIC, HashSet, Words, find_words, small_batches

_LEAST_RUN = 4  # words of a run that may start or extend a chain
_COVERED = 0.5  # share of a notice that must be there for its label


class SuffixAutomaton:
    """A generalised suffix automaton over sequences of word hashes."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # text -> place after one occurrence
        for i, text in enumerate(texts):
            last = 0
            for place, word in enumerate(text, 1):
                last = self._extend(last, word)
                self.ends[last].setdefault(i, place)
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            for i, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(i, place)

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.ends.append({})
        return len(self.link) - 1

    def _redirect(self, state: int, word: int, old: int) -> int:
        """Split ``old`` so that a state of exactly the wanted length exists."""
        split = self._copy(old, self.length[state] + 1)
        self.link[old] = split
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            there = self.next[last][word]
            return there if self.length[there] == self.length[last] + 1 else self._redirect(last, word, there)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        self.ends.append({})
        new, state = len(self.link) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            there = self.next[state][word]
            self.link[new] = there if self.length[there] == self.length[state] + 1 else self._redirect(state, word, there)
        return new

    def read(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest known run that ends there."""
        state, size = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield state, size


class LicenceScanner:
    """Phrases and notices in one automaton, with the look-ups that a scan needs."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]) -> None:
        self.labels = [*phrases, *notices]
        self.phrases = len(phrases)
        self.texts = [find_words(pa.array([t]), NON_ALPHANUMERIC, lower=True).hashes.tolist() for t in (*phrases.values(), *notices.values())]
        self.automaton = SuffixAutomaton(self.texts)
        self.vocabulary = HashSet(np.array([w for t in self.texts for w in t], np.uint64))
        self.shortest = min(map(len, self.texts))
        # A run ends with a phrase if the phrase's state lies on its way along the suffix links.
        whole = {}
        for i in range(self.phrases):
            state = 0
            for word in self.texts[i]:
                state = self.automaton.next[state][word]
            whole.setdefault(state, []).append(i)
        self.closes: list[tuple[int, ...]] = [()] * len(self.automaton.link)
        for state in sorted(range(1, len(self.closes)), key=lambda s: self.automaton.length[s]):
            self.closes[state] = (*self.closes[self.automaton.link[state]], *whole.get(state, ()))

    def scan(self, words: list[int], begin: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Phrases as (phrase, start) and maximal runs as (start, length, notice, place in it)."""
        found, runs, last = [], [], (0, 0)
        for i, (state, size) in enumerate(self.automaton.read(words)):
            for p in self.closes[state]:
                if size >= len(self.texts[p]):
                    found.append((p, begin + i + 1 - len(self.texts[p])))
            if size <= last[1]:
                runs += self._placed(begin + i, *last)
            last = state, size
        return found, runs + self._placed(begin + len(words), *last)

    def _placed(self, end: int, state: int, size: int) -> list[tuple[int, int, int, int]]:
        if size < _LEAST_RUN:
            return []
        return [(end - size, size, t, place - size) for t, place in self.automaton.ends[state].items() if t >= self.phrases]

    def covered(self, runs: list[tuple[int, int, int, int]]) -> dict[str, float]:
        """Per notice the largest share of its words that one chain of runs covers.

        A chain ends where the notice starts over or where more foreign words
        than the notice has lie between two runs.
        """
        best: dict[str, float] = {}
        chain: dict[int, tuple[int, int, int]] = {}  # notice -> end in the document, end in it, words covered
        for start, size, t, place in runs:
            at, upto, words = chain.get(t, (0, 0, 0))
            if place + size <= upto or start - at > len(self.texts[t]):
                upto, words = 0, 0
            words += place + size - max(place, upto)
            chain[t] = start + size, place + size, words
            best[self.labels[t]] = max(best.get(self.labels[t], 0.0), words / len(self.texts[t]))
        return best


@lru_cache(maxsize=1)
def default_scanner() -> LicenceScanner:
    return LicenceScanner(licence_texts.PHRASES, licence_texts.NOTICES)


def _stretches(words: Words, scanner: LicenceScanner) -> Iterator[tuple[int, int, int]]:
    """Runs of licence words, as (text, first word, end); no match can reach beyond one."""
    known = np.sort(scanner.vocabulary.find(words.hashes)[0])
    if not known.size:
        return
    owners = np.searchsorted(words.bounds, known, "right") - 1
    breaks = np.flatnonzero((np.diff(known) != 1) | (np.diff(owners) != 0)) + 1
    first, last = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(known)]))
    long = last - first >= scanner.shortest
    yield from zip(owners[first[long]].tolist(), known[first[long]].tolist(), (known[last[long] - 1] + 1).tolist())


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row what licence wording it holds.

    Returns ``doc_id, n_words, spans, phrase_labels, labels, score``. ``spans``
    lists every phrase as ``(label, first_word, n_words)``; ``phrase_labels``
    are their distinct labels and ``labels`` also those of notices of which at
    least half is there. ``score`` is 1 with a phrase, else the largest covered
    share of a notice. A null or empty text has no words, labels or spans.
    """
    schema = "doc_id long, n_words long, spans array<struct<label string, first_word long, n_words long>>, phrase_labels array<string>, labels array<string>, score double"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = default_scanner()
        kind = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
        for batch in small_batches(batches):
            words = find_words(batch.column(1), NON_ALPHANUMERIC, lower=True)
            phrases: dict[int, list] = {}
            runs: dict[int, list] = {}
            for text, a, b in _stretches(words, own):
                found, placed = own.scan(words.hashes[a:b].tolist(), a - int(words.bounds[text]))
                if found:
                    phrases.setdefault(text, []).extend(found)
                if placed:
                    runs.setdefault(text, []).extend(placed)
            spans, bases, labels, scores = [], [], [], []
            for i in range(batch.num_rows):
                here, shares = phrases.get(i, ()), own.covered(runs[i]) if i in runs else {}
                base = {own.labels[p] for p, _ in here}
                spans.append([{"label": own.labels[p], "first_word": at, "n_words": len(own.texts[p])} for p, at in here])
                bases.append(sorted(base))
                labels.append(sorted(base | {x for x, share in shares.items() if share >= _COVERED}))
                scores.append(1.0 if base else max(shares.values(), default=0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words.counts), pa.array(spans, pa.list_(kind)), pa.array(bases, pa.list_(pa.string())), pa.array(labels, pa.list_(pa.string())), pa.array(scores, pa.float64())],
                ["doc_id", "n_words", "spans", "phrase_labels", "labels", "score"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)
