"""Stages of the corpus pipeline on small, invented documents."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.encoding import tokenizer_file
from tests.support import data_dir


@pytest.fixture(scope="module")
def long_text():
    return " ".join(f"word{i}" for i in range(60))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")


def _left(docs):
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect())


def test_a_dropped_copy_takes_no_other_text_of_its_id_along(spark, scratch_dir):
    docs = _docs(spark, [(1, "a b"), (1, "c d"), (2, "a b"), (None, "a b"), (None, "e"), (3, None), (4, "")])
    kept = corpus_pipeline.drop_copies(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert _left(kept) == [(-1, "e"), (1, "c d"), (2, "a b"), (4, "")]


def test_one_row_of_equal_texts_stays_if_they_share_an_id_or_have_none(spark, scratch_dir):
    docs = _docs(spark, [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, "d"), (None, "e"), (2, None), (2, ""), (3, "f"), (3, "f"), (4, "f")])
    kept = corpus_pipeline.drop_copies(spark, docs.repartition(3), scratch_dir)
    assert kept.columns == docs.columns
    assert _left(kept) == [(-1, "d"), (-1, "e"), (1, "a b"), (1, "c"), (2, ""), (4, "f")]


def test_one_of_each_near_duplicate_group_stays(spark, scratch_dir, long_text):
    docs = _docs(spark, [(1, long_text), (1, "other words stay here now"), (None, long_text + " more"), (5, None), (5, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    left = [text for _, text in _left(kept)]
    assert kept.columns == docs.columns
    assert len(left) == 4 and "other words stay here now" in left and left.count("") == 2


def test_only_the_contaminated_text_of_an_id_goes(spark, scratch_dir, long_text):
    spark.createDataFrame([("q1", long_text)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = _docs(spark, [(1, long_text), (1, "clean"), (2, None)])
    assert _left(corpus_pipeline.drop_benchmark_passages(spark, docs, scratch_dir)) == [(1, "clean"), (2, "")]


def test_stages_take_columns_named_like_their_own_keys(spark, scratch_dir, long_text):
    spark.createDataFrame([("q1", long_text)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, "a b", 7, "x"), (2, "a b", 8, "y"), (3, long_text, 9, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int, Dropped_Row_Key string")
    for stage, kept in ((corpus_pipeline.drop_copies, {2, 3}), (corpus_pipeline.drop_near_duplicates, None), (corpus_pipeline.drop_benchmark_passages, {1, 2})):
        left = stage(spark, docs, scratch_dir)
        assert left.columns == docs.columns
        assert kept is None or {r.doc_id for r in left.collect()} == kept


def test_toxic_documents_go_and_clean_ones_stay(spark, scratch_dir):
    # Invented sentences; "blarghead" is the insult to learn.
    rows = [(i, f"note {i} on subject {i * 7} of list {i * 13}" + (f", you are a blarghead {i}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = _docs(spark, [(i, text) for i, text, _ in rows] + [(900, None), (None, "one quiet text")])
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert _left(kept) == sorted([(i, text) for i, text, toxic in rows if not toxic] + [(900, ""), (-1, "one quiet text")])


def test_whole_pipeline_packs_what_its_stages_keep(spark):
    folder = data_dir("sf0.001")
    pieces = corpus_pipeline.run(spark, folder).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert len(ids[piece.doc_id]) == 4 * piece.start
        ids[piece.doc_id] += bytes(piece.ids)
    assert len(texts) / 2 < len(ids) < len(texts)
    assert len({texts[i] for i in ids}) == len(ids)
    for i, raw in ids.items():
        assert np.frombuffer(raw, "<u4").tolist() == tokenizer.encode(texts[i], add_special_tokens=False).ids + [0]
    places = sorted((r.sequence_id, r.offset, len(r.ids) // 4) for r in pieces)
    assert all(a + n == (b if s == t else 1024) for (s, a, n), (t, b, _) in zip(places, places[1:]))
