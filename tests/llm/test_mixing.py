"""Source mixing: exact targets from a plain loop, sums kept by every move, and reruns that agree."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import pytest

from marketlens.llm import jobs, mixing
from tests.support import data_dir


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, words = set(), sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in full]
        level = (words - sum(most * sizes[s] for s in full)) / (sum(weight[s] for s in free) or 1)
        new = {s for s in free if level * weight[s] > most * sizes[s]}
        if not new:
            return {s: most * sizes[s] if s in full else level * weight[s] for s in sizes}
        full |= new


def check(docs, got):
    """``docs``: (id, source, text); ``got``: (id, size, source_size, target, taken)."""
    size = {i: len(re.findall("[^ \t-\r]+", t or "")) for i, _, t in docs}
    source, total = {i: s for i, s, _ in docs}, defaultdict(int)
    for i, s in source.items():
        total[s] += size[i]
    targets, taken = plain_targets(total), defaultdict(int)
    assert sorted(r[0] for r in got) == sorted(size)
    for i, n, own, target, words in got:
        assert n == size[i] and own == total[source[i]] and target == pytest.approx(targets[source[i]])
        assert words in [k * n for k in range(4)]
        taken[source[i]] += words
    return {s: (taken[s] - targets[s]) / max(total[s], 1) for s in total}


def test_moves_keep_words_and_documents():
    draw, sums = Random(1), [0.0] * 3
    for _ in range(20_000):
        sizes = [draw.choice([0, 1, 5, 9, 1000]) for _ in range(3)]
        shares = [draw.random() for _ in range(3)]
        after = mixing.move(shares, sizes, draw)
        assert any(p in (0.0, 1.0) for p in after) and all(0 <= p <= 1 for p in after)
        assert sum(after) == pytest.approx(sum(shares), abs=1e-6)
        assert sum(p * s for p, s in zip(after, sizes)) == pytest.approx(sum(p * s for p, s in zip(shares, sizes)), abs=1e-4)
        again = mixing.move([0.2, 0.5, 0.7], [3, 8, 4], draw)
        sums = [a + b for a, b in zip(sums, again)]
    # On average every document keeps its share.
    assert [s / 20_000 for s in sums] == pytest.approx([0.2, 0.5, 0.7], abs=0.02)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mixture_of_documents(spark, scale):
    folder = data_dir(scale)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()]
    got = [tuple(r) for r in jobs.source_mixture(spark, folder).collect()]
    assert max(map(abs, check(docs, got).values())) < 0.02
    assert sorted(map(tuple, jobs.source_mixture(spark, folder).collect())) == sorted(got)


def test_many_cells_with_a_hot_source_and_long_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_CELL", 20)
    draw = Random(2)
    rows = [(i, draw.choice(["a"] * 6 + ["b", "c", None, "é"]), "w " * min(2000, int(draw.paretovariate(1) * 5))) for i in range(3000)]
    rows += [(5000, "a", "w " * 40_000), (5001, "z", None), (5002, "y", "one"), (5003, "", "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int").repartition(7)
    got = mixing.mix_sources(docs).selectExpr("doc_id", "size", "source_size", "target", "copies * size").collect()
    away = check(rows, [tuple(r) for r in got])
    # Cells of 20 documents leave few to choose from at the end.
    assert all(abs(x) < 0.005 for s, x in away.items() if s != "y"), away
    # Another layout of the same rows gives the same mix.
    again = mixing.mix_sources(docs.repartition(3)).selectExpr("doc_id", "size", "source_size", "target", "copies * size").collect()
    assert sorted(again) == sorted(got)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, None, "a b")] * 50 + [(1, "s", "a")], "doc_id long, source string, text string")
    assert mixing.mix_sources(docs).count() == 51
    assert mixing.mix_sources(docs.limit(0)).count() == 0
