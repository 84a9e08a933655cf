"""Loading raw CSV extracts and the marketing-spend seed into named tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.csv import csv_extract
from marketlens.sources.publish import ensure_namespace, replace_table
from marketlens.sources.schemas import RAW_SCHEMAS, SEED_SCHEMA
from marketlens.sources.tables import conform

log = logging.getLogger(__name__)


class ExtractError(Exception):
    """An extract could not be loaded; ``table`` names it, and its old table is still in place."""

    def __init__(self, table: str, path: str) -> None:
        super().__init__(f"extract {table} at {path} could not be loaded; its old table stays")
        self.table = table

# Only the reviews extract carries quoted line breaks.
MULTI_LINE_TABLES = frozenset({"order_reviews"})


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def ingest_raw_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    database: str = "marketplace_raw",
    file_format: str = "{folder}/{name}.csv",
    time_zone: str = "UTC",
) -> DataFrame:
    """Load the nine raw CSV extracts into tables of ``database``, each replaced in full.

    Each extract is read against its declared schema (reviews in multi-line
    mode) and written as Parquet under ``target_dir/<table>``, in one pass. A missing file
    is skipped with a warning and its old table stays. A malformed one ends the
    load with an :class:`ExtractError`: tables loaded before it are new, and it and all
    after it keep their old rows, readable throughout. Rerunning replaces every table again. Returns ``(table_name, row_count)`` for the tables
    loaded, counted from the written files.
    """
    ensure_namespace(spark, database, target_dir)
    loaded = []
    for name, schema in RAW_SCHEMAS.items():
        path = file_format.format(folder=source_dir.rstrip("/"), name=name)
        if not _exists(spark, path):
            log.warning("extract %s not found at %s; keeping its old table", name, path)
            continue
        try:
            df = csv_extract(spark, path, schema, time_zone, multi_line=name in MULTI_LINE_TABLES)
            written = replace_table(df, os.path.join(target_dir, name), name, database)
        except Exception as error:
            raise ExtractError(name, path) from error
        loaded.append((name, written.count()))
    return spark.createDataFrame(loaded, "table_name string, row_count bigint")


def load_marketing_spend(
    seed: DataFrame,
    target_dir: str,
    database: str = "marketplace_raw",
    table: str = "marketing_spend",
) -> DataFrame:
    """Write the monthly marketing-spend seed as a named table; returns it read back.

    ``month`` stays the ``yyyy-MM`` text: inferring it would turn it into a
    timestamp. The acquisition-cost mart reads this table, so load it first.
    """
    spark = seed.sparkSession
    ensure_namespace(spark, database, target_dir)
    return replace_table(
        conform(seed, SEED_SCHEMA), os.path.join(target_dir, table), table, database
    )
