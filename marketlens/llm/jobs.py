"""Corpus jobs: each reads the tables in a folder and returns one result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import contamination, exact, language, licences, mixing, overlap, packing, phrases, prefixcounts, repeats, tokenfiles, toxicity, whitening
from marketlens.llm.encoding import tokenizer_file
from marketlens.session import output_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id; rows without an id are in none."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a filter learned on three of four folds."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    return language.identify(docs, model).select("doc_id", held_out, "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    found = exact.deduplicate(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files and report what the files hold."""
    target = output_folder(spark, "token-files")
    tokenfiles.write_token_files(_table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), end_id=2)
    ids = tokenfiles.read_token_files(spark, target)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from stems learned on four of five folds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    grammar = toxicity.train(docs, labels.where(_fold(5) != 0))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return toxicity.score(docs, grammar).select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 1024 tokens."""
    found = prefixcounts.prefix_counts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence wording in every document: how often, where, and of which licences."""
    found = licences.scan_licences(_table(spark, folder, "documents"))
    starts = F.col("spans.first_word")
    return found.select(
        "doc_id",
        "n_words",
        F.size("spans").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and which items they come from.

    A document counts as contaminated if they make up a twentieth of it.
    """
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words or more that stand earlier in the corpus."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 or more of their four-word shingles."""
    return overlap.near_duplicates(_table(spark, folder, "documents"), shingle=4, percent=85)


def phrase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words hold together most firmly."""
    found = phrases.common_phrases(_table(spark, folder, "documents"))
    return found.select("lang", "rank", "phrase", F.col("together").alias("a"), F.col("first").alias("l"), F.col("second").alias("r"), F.col("words").alias("n"), "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 leading components, scaled to equal spread.

    ``deviation`` is null where it passes the range of a long.
    """
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    return whitening.whiten(vectors, model).select(
        "vec_id",
        "component",
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        "explained",
        F.lit(model.identity_error).alias("identity_error"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    found = mixing.mix_sources(_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
