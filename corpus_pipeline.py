"""From raw documents to training sequences, in five stages.

Toxic documents go first. Then one copy of each text stays, then one document of
each group of near duplicates, then documents that hold benchmark passages go, and
what is left is packed into sequences of token ids. Each stage takes the documents
that its predecessor kept and the folder of tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import contamination, exact, overlap, packing, toxicity
from marketlens.llm.encoding import tokenizer_file
from marketlens.llm.storage import stored


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _row_key(digest: Column) -> Column:
    """Tells rows apart by id and text, as ids may be missing or shared by different texts."""
    return F.xxhash64("doc_id", digest)


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the documents have such a column already."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts with their row keys as ids."""
    return docs.select(_row_key(_digest()).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row keys aren't in ``dropped``, with the columns they had."""
    key = _free_name(docs, "dropped_row_key")
    return docs.join(dropped.toDF(key), _row_key(_digest()) == F.col(key), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the grammar learned from the labels doesn't call toxic."""
    grammar = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.reject_toxic(docs, grammar)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the largest id, and one row of it."""
    key = _free_name(docs, "row_key")
    rows = exact.deduplicate(docs).groupBy(_row_key(F.col("digest")).alias(key))
    marked = stored(rows.agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1 or not kept"), "copied-rows")
    # Only rows that share id and text with another one travel to meet it.
    repeated = docs.withColumn(key, _row_key(_digest())).join(marked.where("kept").select(key), key, "left_semi")
    return _without(docs, marked.select(key)).unionByName(repeated.dropDuplicates([key]).drop(key))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts linked by 0.8 of their five-word shingles, the document with the smallest row key."""
    return _without(docs, overlap.near_duplicates(_keyed(docs)).where("component_id <> doc_id").select("doc_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages."""
    found = contamination.find_contamination(_keyed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0 and 20 * n_hit >= n_words").select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
