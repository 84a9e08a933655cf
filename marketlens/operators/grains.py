"""Does each mart hold one row per thing it describes?"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# The columns that tell the rows of each mart apart.
MART_GRAINS: dict[str, tuple[str, ...]] = {
    "fct_orders": ("order_id",),
    "dim_products": ("product_id",),
    "fct_customer_orders": ("customer_id",),
    "dim_customers": ("customer_id",),
    "fct_revenue": ("order_id",),
    "fct_payments": ("order_id", "payment_sequential"),
    "fct_cac_payback": ("order_month",),
    "fct_deliveries": ("order_id",),
    "fct_seller_performance": ("order_month", "seller_id"),
    "fct_category_performance": ("order_month", "product_category_name_english"),
    "fct_order_reviews": ("order_month", "customer_state"),
    "fct_product_reviews": ("order_month", "product_id"),
    "fct_customer_features": ("customer_id",),
    "fct_order_features": ("order_id",),
    "fct_product_features": ("product_id",),
}


def grain_counts(mart: DataFrame, grain: Sequence[str]) -> DataFrame:
    """One row: ``row_count``, ``grain_count`` and ``repeated_count`` of ``mart``; null is a value like any other."""
    sizes = mart.groupBy(*grain).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("grain_count"), F.count_if(F.col("n") > 1).alias("repeated_count")
    )


def check_mart_grains(
    spark: SparkSession, read: Callable[[str], DataFrame], grains: Mapping[str, Sequence[str]] = MART_GRAINS, at_once: int = 4
) -> DataFrame:
    """Test every mart that ``read`` returns by name, and report the counts of each.

    A mart that can't be read fails with null counts and doesn't keep the others from being
    tested. The names of all marts that fail are logged as a warning; their rows
    have ``passed`` false.
    """

    def test(name: str) -> tuple:
        try:
            counts = grain_counts(read(name), grains[name]).first()
        except PySparkException as error:
            log.warning("mart %s could not be tested: %s", name, error)
            return (name, None, None, None, False)
        return (name, *counts, counts.repeated_count == 0)

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        results = list(pool.map(test, grains))
    failed = [name for name, *_, passed in results if not passed]
    if failed:
        log.warning("marts that fail their grain test: %s", ", ".join(failed))
    return spark.createDataFrame(results, "mart_name string, row_count long, grain_count long, repeated_count long, passed boolean")
