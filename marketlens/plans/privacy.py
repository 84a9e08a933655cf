"""Removing what identifies persons who stopped buying."""

from __future__ import annotations

import hashlib
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import local_time
from marketlens.functions.calendar import LOCAL_ZONE
from marketlens.session import remove_output
from marketlens.sources.versions import current_folders, new_version, switch


def inactive_persons(orders: DataFrame, customers: DataFrame, days: int = 730, zone: str = LOCAL_ZONE) -> DataFrame:
    """``person``: everyone whose latest purchase lies more than ``days`` local days before the latest of all.

    Orders of every status count. Persons without a purchase aren't inactive.
    """
    bought = orders.groupBy("customer_id").agg(F.max(F.to_date(local_time(F.col("order_purchase_timestamp"), zone))).alias("day"))
    today = bought.agg(F.max("day")).first()[0]
    accounts = customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    latest = bought.join(accounts, "customer_id").groupBy("person").agg(F.max("day").alias("day"))
    return latest.where(F.datediff(F.lit(today).cast("date"), "day") > days).select("person")


def _new_ids(key: bytes):
    """A function from ids to ids of 32 hex digits that nobody can compute without ``key``."""

    @F.pandas_udf("string")
    def new_id(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hashlib.blake2b(i.encode(), key=key, digest_size=16).hexdigest())

    return new_id


def anonymize_inactive_customers(
    orders: DataFrame, customers: DataFrame, order_reviews: DataFrame, touches: DataFrame, target_dir: str, days: int = 730, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Write customers, reviews and visits without what identifies inactive persons; returns the customers.

    Such a person gets a new id on all their accounts and visits, and loses city, ZIP prefix
    and the words of their reviews. States, scores and times stay, and so do all rows.

    New ids come from a random key that only this call's memory holds. It is the same for the
    three tables, also when a lost executor's work is repeated, and no list of old
    and new ids is ever stored. The tables lie in one folder, and readers are switched to it when all
    three are complete (see :func:`read_anonymized`); after a stop, a rerun writes all three anew.
    """
    spark = customers.sparkSession
    persons = inactive_persons(orders, customers, days, zone)
    persons = persons.withColumn("new_id", _new_ids(secrets.token_bytes(32))("person"))
    inactive = F.col("new_id").isNotNull()
    new_person = F.coalesce("new_id", "customer_unique_id").alias("customer_unique_id")

    def with_new_ids(df: DataFrame) -> DataFrame:
        return df.join(persons, df["customer_unique_id"] == persons["person"], "left")

    def unless(condition, df: DataFrame, *hidden: str) -> list:
        return [F.when(~condition, F.col(c)).alias(c) if c in hidden else new_person if c == "customer_unique_id" else F.col(c) for c in df.columns]

    accounts = customers.join(persons, customers["customer_unique_id"] == persons["person"], "left_semi").select("customer_id")
    silenced = orders.join(accounts, "customer_id", "left_semi").select(F.col("order_id").alias("silenced")).distinct()
    reviews = order_reviews.join(silenced, order_reviews["order_id"] == silenced["silenced"], "left")
    tables = {
        "customers": with_new_ids(customers).select(
            *unless(inactive, customers, "customer_zip_code_prefix", "customer_city"), inactive.alias("anonymized")
        ),
        "order_reviews": reviews.select(
            *unless(F.col("silenced").isNotNull(), order_reviews, "review_comment_title", "review_comment_message")
        ),
        "marketing_touches": with_new_ids(touches).select(*unless(inactive, touches)),
    }
    version = new_version()
    try:
        for name, df in tables.items():
            df.write.parquet(f"{target_dir}/{version}/{name}")
    except Exception:
        remove_output(spark, f"{target_dir}/{version}")
        raise
    switch(spark, target_dir, [version])
    return read_anonymized(spark, target_dir, "customers")


def read_anonymized(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """One of the three tables, from the last run that completed them all."""
    (version,) = current_folders(spark, target_dir)
    return spark.read.parquet(f"{target_dir}/{version}/{name}")
