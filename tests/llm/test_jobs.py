"""Every column of the corpus jobs, on given tables, against plain Python or the tokenizers library."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import jobs
from marketlens.llm.encoding import tokenizer_file
from tests.support import data_dir

BLANK_WORDS = r"[^\x20\x09-\x0D]+"
PLAIN_WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df):
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


def held(i, folds, fold):
    return crc32(str(i).encode()) % folds == fold


def test_document_languages(spark, folder):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = rows(jobs.document_languages(spark, folder))
    assert found.keys() == lang.keys() and all(h == held(i, 4, 2) and 0 <= score <= 1 for i, (h, _, score) in found.items())
    tested = [pred == lang[i] for i, (h, pred, _) in found.items() if h and lang[i]]
    assert sum(tested) >= 0.9 * len(tested)


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    expected = {i: (max(g), len(g), i == max(g), sha(texts[i])) for g in groups.values() for i in g}
    assert rows(jobs.exact_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")) == expected


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(BLANK_WORDS, lower(text))
        sets[i] = {tuple(words[a : a + 4]) for a in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    assert rows(jobs.near_duplicate_groups(spark, folder)) == {i: (len(s), root[i]) for i, s in sets.items()}


def test_benchmark_contamination(spark, folder, texts):
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = re.findall(PLAIN_WORDS, lower(r.text or ""))
        for a in range(max(1, len(words) - 12)) if words else ():
            windows[tuple(words[a : a + 13])].add(str(r.item_id))
    sizes, expected = {len(w) for w in windows}, {}
    for i, text in texts.items():
        words, hit, items = re.findall(PLAIN_WORDS, lower(text)), set(), set()
        for n in sizes:
            for a in range(len(words) - n + 1):
                if own := windows.get(tuple(words[a : a + n])):
                    hit |= set(range(a, a + n))
                    items |= own
        expected[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), len(hit) > 0 and 20 * len(hit) >= len(words))
    assert rows(jobs.benchmark_contamination(spark, folder)) == expected


def test_token_jobs(spark, folder, texts):
    words, pieces = (Tokenizer.from_file(tokenizer_file(name)) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    start, files = 0, {}
    for i in sorted(texts):
        ids = words.encode(texts[i], add_special_tokens=False).ids + [2]
        files[i] = (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows(jobs.token_file_contents(spark, folder)) == files
    ids = {i: pieces.encode(text, add_special_tokens=False).ids for i, text in texts.items()}
    assert rows(jobs.document_token_counts(spark, folder)) == {i: (len(texts[i].encode()), len(x), len(x) > 1024) for i, x in ids.items()}
    seen, places = defaultdict(int), []
    for r in jobs.packed_sequences(spark, folder).orderBy("doc_id", "start").collect():
        own = np.array([*ids[r.doc_id], 0], "<u4")
        assert (r.start, r.doc_tokens) == (seen[r.doc_id], len(own))
        assert r.ids_crc32 == crc32(own[r.start : r.start + r.length].tobytes())
        seen[r.doc_id] += r.length
        places.append((r.sequence_id, r.offset, r.length))
    assert seen == {i: len(x) + 1 for i, x in ids.items()}
    places.sort()
    assert places[0][1] == 0 and all((t, b) == ((s, a + n) if a + n < 1024 else (s + 1, 0)) for (s, a, n), (t, b, _) in zip(places, places[1:]))


def test_document_toxicity(spark, folder, texts):
    found = rows(jobs.document_toxicity(spark, folder))
    assert found.keys() == texts.keys()
    assert all(h == held(i, 5, 0) and 0 <= score <= 1 and predicted == int(score >= 0.5) for i, (h, score, predicted) in found.items())


def test_licence_mentions(spark, folder, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = rows(jobs.licence_mentions(spark, folder))
    for i, text in texts.items():
        words = re.findall(PLAIN_WORDS, lower(text))
        places = [(a, label) for phrase, label in phrases.items() for a in range(len(words)) if words[a : a + len(phrase.split())] == phrase.split()]
        starts, base = [a for a, _ in places], sorted({label for _, label in places})
        assert found[i][:5] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(base))
        assert set(base) <= set(found[i][5].split(",")) and 0 <= found[i][6] <= 1


def test_repeated_passages_removed(spark, folder, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        words = re.findall(BLANK_WORDS, texts[i])
        gone = set()
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                gone |= set(range(a, a + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), sha(" ".join(w for a, w in enumerate(words) if a not in gone)))
    assert rows(jobs.repeated_passages_removed(spark, folder)) == expected
