"""One spelling for every city."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.publish import replace_table

# Table and the column that names its city.
CITY_COLUMNS = {"customers": "customer_city", "sellers": "seller_city", "geolocation": "geolocation_city"}


def tidy_name(name: str) -> str:
    """Lower case, single spaces between words, composed letters."""
    return unicodedata.normalize("NFC", re.sub(r"\s+", " ", name.lower()).strip(" "))


def without_accents(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")


def _name_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        tidy = batch["spelling"].map(tidy_name)
        yield batch.assign(tidy=tidy, city=tidy.map(without_accents))


def standard_city_names(tables: Mapping[str, DataFrame], columns: Mapping[str, str] = CITY_COLUMNS) -> DataFrame:
    """``spelling, standard_city, row_count``: the usual form of each city name found in ``tables``.

    Spellings that differ only in case, accents or spaces name one city, and the tidied form
    with the most rows stands for it. A name of blanks only has none. Rows are counted per spelling first,
    so Unicode forms, which Spark can't compute, are worked out in Python once per spelling.
    """
    names = reduce(DataFrame.union, [tables[t].select(F.col(c).alias("spelling")).where(F.col(c).isNotNull()) for t, c in columns.items()])
    counts = names.groupBy("spelling").agg(F.count(F.lit(1)).alias("row_count"))
    keyed = counts.mapInPandas(_name_keys, "spelling string, row_count long, tidy string, city string")
    forms = keyed.groupBy("city", "tidy").agg(F.sum("row_count").alias("rows"))
    usual = forms.groupBy("city").agg(F.min_by("tidy", F.struct(-F.col("rows"), "tidy")).alias("usual"))
    return keyed.join(usual, "city").select("spelling", F.when(F.col("usual") != "", F.col("usual")).alias("standard_city"), "row_count")


def standardize_city_names(tables: Mapping[str, DataFrame], target_dir: str, columns: Mapping[str, str] = CITY_COLUMNS) -> DataFrame:
    """Write ``tables`` to ``target_dir`` with standard city names, and return the names.

    All other values and all rows stay as they are.
    """
    names = replace_table(standard_city_names(tables, columns), f"{target_dir}/city_names")
    for table, column in columns.items():
        df = tables[table]
        lookup = names.select(F.col("spelling").alias("_spelling"), F.col("standard_city").alias("_standard"))
        joined = df.join(lookup, df[column] == lookup["_spelling"], "left")
        replace_table(joined.withColumn(column, F.col("_standard")).select(*df.columns), f"{target_dir}/{table}")
    return names
