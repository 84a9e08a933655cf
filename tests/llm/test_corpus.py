"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlens.llm import clauses, contamination, exact, language, licences, overlap, packing, prefixcounts, repeats, tokenfiles, toxicity
from marketlens.llm.components import _roots, components
from marketlens.llm.encoding import Encoder, tokenizer_file
from marketlens.llm.words import BLANKS, find_words

SCHEMA = "doc_id long, text string, lang string, tokens int, score double, row int"


def _texts() -> list[str | None]:
    """Invented texts: random words, copies, edited copies, shared passages and odd cases."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    passage, out = make(40), [None, "", "  \n ", "one", "One two", "a  b\t c\n\nd", "x" * 5000, "<|endoftext|> it's  they've"]
    for i in range(60):
        text = make(rng.randint(5, 150))
        out.append(text)
        if i % 6 == 0:
            out += [text, text.upper(), text + " end"]
        if i % 5 == 0:
            out.append(make(10) + " " + passage + "\n" + make(15))
    return out


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The other columns have names that operators use for columns of their own.
    return spark.createDataFrame([(i, t, None, 1, 0.5, 7) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def _words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def _lower(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_words_and_hashes(texts):
    found = find_words(pa.array(texts), BLANKS)
    assert found.counts.tolist() == [len(_words(t)) for t in texts]
    names = dict(zip((w for t in texts for w in _words(t)), found.hashes.tolist()))
    assert len(set(names.values())) == len(names)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(texts, name):
    ids, bounds = Encoder(tokenizer_file(name)).encode(pa.array(texts, pa.string()))
    library = Tokenizer.from_file(tokenizer_file(name))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_count_of_every_prefix_equals_the_library(spark, docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in prefixcounts.prefix_counts(docs.where("doc_id < 20"), path).collect():
        text = (texts[row.doc_id] or "")[:120]
        for n in range(len(text) + 1):
            assert prefixcounts.tokens_in(row.steps, n) == len(library.encode(text[:n], add_special_tokens=False))
        assert row.n_bytes == len((texts[row.doc_id] or "").encode())
    assert prefixcounts.longest_within(np.array([1, 0, 1, -1, 1], "<i2").tobytes(), 1) == 4


def test_packing_round_trip(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library, pieces = Tokenizer.from_file(path), packing.pack(docs, path, length=64).collect()
    places = sorted((p.sequence_id, p.offset, len(p.ids) // 4) for p in pieces)
    assert all(b[:2] == ((a[0], a[1] + a[2]) if a[1] + a[2] < 64 else (a[0] + 1, 0)) for a, b in zip(places, places[1:]))
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_token_files_round_trip(spark, docs, texts, scratch_dir):
    path = tokenizer_file("word_bpe_49k.json")
    tokenfiles.write_token_files(docs, scratch_dir + "/ids", path, end_id=2, file_tokens=1500)
    rows, library, start = {r.doc_id: r for r in tokenfiles.read_token_files(spark, scratch_dir + "/ids").collect()}, Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[i].start, np.frombuffer(rows[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_exact_copies(docs, texts):
    groups = {t: [i for i, u in enumerate(texts) if (u or "") == t] for t in {t or "" for t in texts}}
    for r in exact.deduplicate(docs).collect():
        own = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert bytes(r.digest) == hashlib.sha256((texts[r.doc_id] or "").encode()).digest()


def test_near_duplicates(docs, texts):
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := _words(_lower(t))) else set() for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 70 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.near_duplicates(docs, shingle=3, percent=70).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def _groups(links):
    """Sets of what the links connect."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    out = {}
    for x in list(parent):
        out.setdefault(find(x), set()).add(x)
    return {frozenset(g) for g in out.values() if len(g) > 1}


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_thinned_postings_connect_what_all_postings_connect(percent):
    rng = random.Random(percent)
    rows = sorted({(rng.randrange(6), s, 1 + s * s % 90) for s in (rng.randrange(300) for _ in range(700))})
    batches = [[r for r in rows if r[1] % 3 == k] for k in range(3)] + [[]]

    def near(postings):
        return [(a, b) for s, a, n in postings for t, b, m in postings if s == t and 100 * min(n, m) >= percent * max(n, m)]

    travelled, links = [], []
    for batch in batches:
        columns = np.array(batch, np.int64).reshape(-1, 3).T
        travel, a, b = overlap.thin_postings(columns[0], columns[1], columns[2], percent)
        travelled += [batch[i] for i in travel.tolist()]
        links += zip(a.tolist(), b.tolist())
    assert _groups(near(travelled) + links) == _groups(near(rows))
    assert percent == 100 or len(travelled) < len(rows)


@pytest.mark.parametrize("percent", [70, 80, 85, 95])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for n in [*range(2, 40), 150] * 5:
        base = rng.integers(1, 1 << 62, n).astype(np.uint64)
        lost = int(rng.integers(0, n - overlap.needed(n, percent) + 1))
        added = max(0, 100 * (n - lost) // percent - n)  # as many as similar sets may have
        sets += [np.sort(base), np.sort(np.concatenate([base[lost:], rng.integers(1, 1 << 62, added).astype(np.uint64)]))]
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    keys, owners = overlap.part_keys(np.concatenate(sets), bounds, percent)
    for i in range(0, len(sets), 2):
        assert np.intersect1d(keys[owners == i], keys[owners == i + 1]).size


def test_a_shared_phrase_makes_no_candidates(spark):
    # Made-up texts: 400 words of their own each, and one phrase that every text has.
    rows = [(i, " ".join([f"w{i}x{j}" for j in range(200)] + ["a phrase that all texts share"] + [f"v{i}x{j}" for j in range(200)])) for i in range(60)]
    assert overlap._candidates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).count() == 0


def test_unrelated_texts_that_share_a_part_are_not_searched(spark, monkeypatch):
    # Made-up texts: neighbours have half of their words in common, so parts of their sets are equal, but none are similar.
    rows = [(i, " ".join(f"w{j}" for j in range(6 * i, 6 * i + 12))) for i in range(200)]
    docs, searched, search = spark.createDataFrame(rows, "doc_id long, text string"), [], overlap._links
    monkeypatch.setattr(overlap, "_links", lambda members, *rest: searched.append(members.count()) or search(members, *rest))
    assert overlap._candidates(docs, 1, 80).count() > 20
    assert {(r.doc_id, r.component_id) for r in overlap.near_duplicates(docs, shingle=1, percent=80).collect()} == {(i, i) for i in range(200)}
    assert searched[0] < 20


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_similar_sets_have_near_signatures(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for n in [*range(1, 60), 700, 40000]:
        base = rng.integers(0, 1 << 63, n).astype(np.uint64)
        sets += [np.sort(base), np.sort(base[n - overlap.needed(n, percent) :])]
    sets.sort(key=len)
    fields = overlap.signatures(np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))).to_pylist()
    fields, sizes = [np.frombuffer(f, np.uint64) for f in fields], np.array([len(s) for s in sets])
    for tiles in (np.zeros(len(sets), int), np.arange(len(sets)) % 2):
        label = overlap.alike(sizes, fields, tiles, percent)
        for i, a in enumerate(sets):
            for j in range(i):
                both = len(np.intersect1d(a, sets[j])) if 100 * sizes[j] >= percent * sizes[i] else 0
                if both and 100 * both >= percent * (sizes[i] + sizes[j] - both) and (tiles[i] != tiles[j] or not tiles.any()):
                    assert label[i] == label[j]


def test_a_crowded_key_ties_its_texts(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_CROWD", 3)
    # Made-up texts: families of near copies that differ in one word.
    rows = [(i, " ".join([f"f{i % 3}w{j}" for j in range(60)] + [f"own{i}"])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {(r.doc_id, r.component_id) for r in overlap.near_duplicates(docs).collect()} == {(i, i % 3) for i in range(60)}


def test_edges_of_a_task_become_a_forest():
    # The same 500 nodes in every batch, each time tied to another one.
    batches = [pa.RecordBatch.from_arrays([pa.array(range(10, 500)), pa.array([k] * 490)], ["a", "b"]) for k in range(10)]
    assert sum(b.num_rows for b in _roots(iter(batches))) == 499


def test_only_texts_with_known_ids_travel(spark):
    texts = spark.range(5000).selectExpr("id as doc_id", "'words' as text")
    found = {r.doc_id for r in overlap._with_ids(texts, spark.range(0, 5000, 100).toDF("first_id")).collect()}
    assert set(range(0, 5000, 100)) <= found and len(found) < 1000


def test_tiles_split_a_block_by_size(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_TILE", 50)
    members = spark.range(1000).selectExpr("7L as block", "id as set_id", "id as first_id", "cast(id % 3 as int) as n")
    tiles = overlap._tiles(members).groupBy("tile").agg({"n": "min", "set_id": "count"}).orderBy("tile").collect()
    assert len(tiles) == 20 and sum(r["count(set_id)"] for r in tiles) == 1000
    assert max(r["count(set_id)"] for r in tiles) < 100
    assert [r["min(n)"] for r in tiles] == sorted(r["min(n)"] for r in tiles)


def test_repeated_passages(docs, texts):
    seen: set[tuple[str, ...]] = set()
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, size=8).collect()}
    for i, text in enumerate(texts):
        words = _words(text)
        keep = [True] * len(words)
        for at in range(len(words) - 7):
            window = tuple(words[at : at + 8])
            if window in seen:
                keep[at : at + 8] = [False] * 8
            seen.add(window)
        assert (found[i].n_words, found[i].text) == (len(words), " ".join(w for w, k in zip(words, keep) if k))


def test_repeated_passages_of_rows_that_share_an_id_or_have_none(spark):
    # All texts are made up for the test.
    long, other = " ".join(f"w{i}" for i in range(40)), " ".join(f"v{i}" for i in range(40))
    rows = [(1, long), (1, long), (2, f"{long} end"), (None, other), (None, other), (None, "x " * 3 + "alone"), (5, other), (5, "its own words"), (6, " ".join(["a b c d"] * 9))]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), size=8).collect()
    kept = Counter((r.doc_id, r.text) for r in found)
    assert kept == Counter([(1, long), (1, long), (2, "end"), (None, other), (None, other), (None, "x x x alone"), (5, ""), (5, "its own words"), (6, "a b c d")])
    # Different texts without an id, or with the same one: a shared passage stays in exactly one of them.
    for i in (None, 3):
        rows = [(i, f"{long} first"), (i, f"second {long}"), (i, f"third {long} x")]
        found = [r.text for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), size=8).collect()]
        assert sum(long in text for text in found) == 1 and sorted(len(t.split()) for t in found)[:2] in ([1, 1], [1, 2])


def test_contamination(spark, docs, texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = {0: " ".join(_words(texts[8])[:30]), 1: texts[9], 2: "one", 3: None, 4: "", 5: texts[9]}
    windows: dict[tuple[str, ...], set[str]] = {}
    for i, text in items.items():
        words = _words(_lower(text), pattern)
        n = min(6, len(words))
        for at in range(len(words) - n + 1) if n else ():
            windows.setdefault(tuple(words[at : at + n]), set()).add(str(i))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for r in contamination.find_contamination(docs, benchmark, size=6).collect():
        words, hit, ids = _words(_lower(texts[r.doc_id]), pattern), set(), set()
        for window, own in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= own
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(ids))


def test_licences(spark):
    notice = licences.licence_texts.NOTICES["isc"]
    rows = [(0, "Under the MIT  License, or the mit-license; CC-BY"), (1, notice.replace("software", "program", 1)), (2, "free of charge"), (3, None)]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.label, s.first_word) for s in found[0].spans] == [("mit", 2), ("mit", 6), ("cc-by", 8)]
    assert found[1].labels == ["isc"] and found[1].score > 0.8 and not found[1].phrase_labels
    assert not found[2].labels and found[3].n_words == 0 and found[3].score == 0


def test_languages_and_toxicity_on_held_out_rows(spark):
    # Invented syllables and insults, made up for the test.
    rng, rows = random.Random(2), []
    parts = {"aa": ["tion", "the", "ing"], "bb": ["sch", "keit", "ung"]}
    for i in range(600):
        lang = rng.choice(list(parts))
        words = ["".join(rng.choices(parts[lang], k=2)) for _ in range(30)]
        if toxic := int(i % 5 == 0):
            words[rng.randrange(30)] = rng.choice(["zorgling", "zorglo"])
        rows.append((i, " ".join(words), lang, toxic))
    frame = spark.createDataFrame([*rows, (600, None, None, None), (601, "12 !", "aa", None)], "doc_id long, text string, lang string, toxic int")
    languages = {r.doc_id: r for r in language.identify(frame, language.train(frame.where("doc_id % 3 > 0"))).collect()}
    assert all(languages[i].lang_pred == lang for i, _, lang, _ in rows if i % 3 == 0)
    assert languages[600].lang_pred == languages[601].lang_pred == language.UNKNOWN
    grammar = toxicity.train(frame, frame.where("doc_id % 3 > 0"))
    scores = {r.doc_id: r.score for r in toxicity.score(frame, grammar).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, _, toxic in rows if i % 3 == 0)
    assert toxicity.reject_toxic(frame, grammar).columns == frame.columns


def test_copies_of_a_toxic_text_make_no_insults_of_its_ordinary_words(spark):
    # Invented words and an invented insult, made up for the test.
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeiklmnorstu", k=7)) for _ in range(1500)]
    clean = [rng.choices(words, k=30) for _ in range(200)]
    toxic = [[*rng.choices(words, k=29), "zorgling"] for _ in range(30)]
    edited = [[w if rng.random() > 0.05 else rng.choice(words) for w in toxic[0]] for _ in range(60)]
    rows = [(i, " ".join(w), int(i >= 200)) for i, w in enumerate([*clean, *toxic, *[toxic[1]] * 60, *edited])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    grammar = toxicity.train(frame, frame)
    tests = [(0, " ".join(toxic[0][:-1])), (1, " ".join(toxic[1][:-1])), (2, " ".join(clean[0][:20]) + " zorgling")]
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(tests, "doc_id long, text string"), grammar).collect()}
    assert scores[0] == scores[1] == 0 and scores[2] > 0.5


def test_long_clean_texts_are_not_toxic_by_accident(spark):
    # Invented words and an invented insult, made up for the test.
    rng = random.Random(6)
    words = ["".join(rng.choices("abdeiklmnorstu", k=7)) for _ in range(1500)]
    make = lambda n, insults: " ".join(" ".join(rng.choices(words, k=9)) + (" zorgling." if i < insults else ".") for i in range(n))
    rows = [(i, make(4, int(i % 5 == 0)), int(i % 5 == 0)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.train(frame, frame)
    tests = spark.createDataFrame([(0, make(2000, 1)), (1, make(2000, 60)), (2, make(2, 1)), (3, make(2000, 0))], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score(tests, grammar).collect()}
    assert [found[i].score >= 0.5 for i in range(4)] == [False, True, True, False]
    assert [found[i].clauses for i in range(4)] == [1, 60, 1, 0]


def test_clause_transducers_alone_and_composed():
    weigh = lambda *symbols, **k: round(clauses.clause_weight([(x, 0.9 if x == clauses.INSULT else 0.0) for x in symbols], **k), 3)
    word, insult, threat, target, negation, report = range(6)
    assert weigh(word, insult) == 0.9 and weigh(target, insult) == 0.92 and weigh(insult, target) == 0.9
    assert weigh(negation, insult) == 0.45 and weigh(insult, negation) == 0.9 and weigh(report, negation, target, insult) == round(0.92 * 0.5 * 0.67, 3)
    assert weigh(threat) == 0 and weigh(threat, word, target) == weigh(target, threat) == 0.7 and weigh(negation, target, threat) == 0.35
    # Composed in either order, transducers that don't touch each other's symbols do the same.
    both = (clauses.NEGATIONS.then(clauses.REPORTS), clauses.REPORTS.then(clauses.NEGATIONS))
    for symbols in product(range(6), repeat=4):
        assert weigh(*symbols, grammar=both[0]) == weigh(*symbols, grammar=both[1])


def test_more_than_64_languages_and_a_rare_one(spark):
    # Invented languages: each writes its words with letters of its own.
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 70 * 5)]
    rows = [(i * 100 + j, " ".join("".join(letters[i * 5 + (j + k + m) % 5] for m in range(3)) for k in range(9)), f"l{i}") for i in range(70) for j in range(2 if i == 69 else 5)]
    rows += [(10_000 + j, rows[0][1], "l0") for j in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(frame, language.train(frame, most_texts=5)).collect()}
    assert all(found[i] == lang for i, _, lang in rows)


def test_rare_insult_among_very_many_candidates(spark):
    # Made-up words: eight toxic texts share 25,000, whose stems are far over 100,000, and one clean text has them too.
    draw = random.Random(5)
    common = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(25_000)]
    rows = [(i, " ".join(draw.sample(common, len(common))), int(i < 8)) for i in range(9)]
    rows += [(100 + i, f"you blarghead {draw.random()} " + " ".join(draw.choices(common, k=30)), 1) for i in range(7)]
    rows += [(200 + i, " ".join(draw.choices(common, k=30)), 0) for i in range(150)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    assert set(toxicity.train(frame, frame).names) >= {"blarghead", "blar…"}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200) if i != 90], "a long, b long").repartition(7)
    roots = Counter(r.root for r in components(edges).collect())
    assert roots == {0: 91, 91: 110}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = tokenizer_file("byte_bpe_50k.json")
    frames = [packing.pack(none, path), exact.deduplicate(none), overlap.near_duplicates(none), repeats.remove_repeats(none), prefixcounts.prefix_counts(none, path)]
    frames += [contamination.find_contamination(none, none, item_col="doc_id"), licences.scan_licences(none), language.identify(none, language.train(none))]
    frames.append(toxicity.score(none, toxicity.train(none, none.withColumn("toxic", none.row))))
    assert [f.count() for f in frames] == [0] * len(frames)


def test_rows_without_id_and_repeated_rows(spark, texts):
    rows = [(None, texts[8]), (None, None), (3, texts[8]), (3, texts[8]), (4, "short")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    for found in (exact.deduplicate(frame), overlap.near_duplicates(frame), repeats.remove_repeats(frame), prefixcounts.prefix_counts(frame, path), contamination.find_contamination(frame, frame, item_col="doc_id")):
        assert found.count() == len(rows)
