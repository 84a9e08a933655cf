"""Phrase ranking against a plain count of every phrase; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import jobs
from marketlens.llm.phrases import PhraseFilter, common_phrases, phrase_keys
from marketlens.llm.words import mix, unmix
from tests.support import data_dir


def plain_ranking(rows, least, most, longest=4):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        held = {}
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i : i + k]] = max(held.get(p[i : i + k], 0), a)
        found = []
        for p, a in often.items():
            if 100 * held.get(p, 0) >= 80 * a:
                continue
            score, _, l, r = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_filter_gives_back_its_phrases_and_merges_exactly():
    rng = np.random.default_rng(5)
    words = [rng.integers(0, 4, 5000).astype(np.uint64) for _ in range(3)]
    assert (unmix(mix(words[0])) == words[0]).all()
    rest = np.stack(words[1:], axis=1)
    parts = [PhraseFilter(phrase_keys(words)[a::2], rest[a::2], np.ones(2500, np.int64)) for a in (0, 1)]
    for bits in (5, 8, 17):
        blocks = [PhraseFilter.merged([p]).blocks(bits) for p in parts]
        read = [PhraseFilter.from_block(bits, 3, *row.values()) for b in blocks for row in b.to_pylist()]
        total = PhraseFilter.merged(read)
        assert Counter(dict(zip(zip(*(w.tolist() for w in total.words())), total.counts.tolist()))) == Counter(zip(*(w.tolist() for w in words)))


def test_different_phrases_under_one_key_stay_apart():
    keys, rest = np.full(5, 7, np.uint64), np.array([[1], [2], [1], [2], [1]], np.uint64)
    total = PhraseFilter.merged([PhraseFilter(keys, rest, np.ones(5, np.int64))])
    assert dict(zip(total.rest[:, 0].tolist(), total.counts.tolist())) == {1: 3, 2: 2}


@pytest.mark.parametrize("most", [2000, 7])
def test_ranking_matches_plain_count(spark, most):
    rng = random.Random(3)
    words = ["New", "york", "the", "a", "of", "über", "état", "x" * 300, "-", "0"]
    rows = [(None, "en"), ("", None), (" \t. ,;", "en"), ("one", "en")]
    for _ in range(300):
        text = "".join(rng.choices(words, [5, 5, 9, 7, 6, 3, 2, 1, 1, 1])[0] + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\r\n", "\x0b"]) for _ in range(rng.randrange(60)))
        rows.append((text, rng.choice(["en", "en", "de", None, ""])))
    rows += [("new york the new york the", "en")] * 40  # a group of copies
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, n long, key string").repartition(5)
    got = common_phrases(docs, least=4, most=most)
    assert sorted(map(tuple, got.collect())) == plain_ranking(rows, 4, most)


def test_empty_table_has_no_phrases(spark):
    assert common_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_ranking_of_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = plain_ranking([(r.text, r.lang) for r in docs.select("text", "lang").collect()], 30, 2000)
    assert sorted(map(tuple, jobs.phrase_ranking(spark, folder).collect())) == expected
