"""Full rebuild: stage, derive and write every mart."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from marketlens.plans.lineage import INTERMEDIATE_MODELS, MART_MODELS, STAGING_MODELS, Lineage
from marketlens.session import use_utc
from marketlens.sources.ingest import load_marketing_spend
from marketlens.sources.publish import ensure_namespace, publish_views, replace_table
from marketlens.sources.tables import RawTables


# Marts by dependency wave once the order fact and product dimension are stored:
# each wave reads only raw tables and marts of earlier waves.
MART_WAVES = (
    (
        "fct_customer_orders",
        "dim_customers",
        "fct_revenue",
        "fct_payments",
        "fct_deliveries",
        "fct_seller_performance",
        "fct_category_performance",
        "fct_order_reviews",
        "fct_product_reviews",
        "fct_order_features",
    ),
    ("fct_cac_payback", "fct_customer_features", "fct_product_features"),
)


DATABASE = "marketplace_marts"

# Marts that are stored in buckets of the column by which they were joined last. Later joins and
# sums on it, such as a search for repeated keys, move no rows.
BUCKETS = {
    "fct_customer_orders": "customer_id",
    "dim_customers": "customer_id",
    "fct_customer_features": "customer_id",
    "fct_payments": "order_id",
    "fct_order_features": "order_id",
}


def build_all_marts(
    raw: RawTables,
    target_dir: str,
    database: str = DATABASE,
    corrected: bool = False,
    parallel_writes: int = 4,
) -> DataFrame:
    """Stage nine sources, derive six intermediate results and write the fifteen marts.

    Staging and intermediate results are published as session views under
    their model names. What several marts read is written first and read back: the product dimension, the
    line items with their products, the review scores, the order fact and the customer scores.
    The marketing-spend seed is loaded as a table before the acquisition-cost
    mart. The remaining marts are written wave by wave; the marts of one wave
    are independent, so up to ``parallel_writes`` of their jobs run at once
    and share the cluster. Every mart is replaced in full, so rerunning after
    a stop leaves the same tables as a clean build. Returns
    ``(mart_name, row_count)``.
    """
    spark = raw.spark
    use_utc(spark)
    ensure_namespace(spark, database, target_dir)
    lineage = Lineage(raw, corrected=corrected)
    publish_views({name: lineage.model(name) for name in STAGING_MODELS + INTERMEDIATE_MODELS})

    def write(name: str, df: DataFrame, bucket_by: str | None = None) -> DataFrame:
        return replace_table(df, os.path.join(target_dir, name), name, database, bucket_by)

    seed = load_marketing_spend(raw.marketing_spend, target_dir, database)
    stored = {"dim_products": write("dim_products", lineage.dim_products)}
    # Many marts join line items or reviews to the order fact. All three are stored in buckets of order_id,
    # the items with their products, so those joins and sums per order move no rows.
    base = Lineage(raw, corrected=corrected, overrides=stored)
    items = write("items_with_products", base.items_with_products, "order_id")
    reviews = write("review_scores", base.stg_order_reviews.drop("review_comment_title", "review_comment_message"), "order_id")
    shared = {
        "items_with_products": items,
        "stg_order_items": items.drop("products"),
        "stg_order_reviews": reviews,
        "marketing_spend": seed,
    }
    base.overrides.update(shared)
    stored["fct_orders"] = write("fct_orders", base.fct_orders, "order_id")
    downstream = Lineage(raw, corrected=corrected, overrides={**stored, **shared})
    downstream.overrides["customer_scores"] = write("customer_scores", downstream.customer_scores, "customer_id")
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for wave in MART_WAVES:
            # Plans are built here, one at a time; only the writes run in parallel.
            frames = {name: downstream.model(name) for name in wave}
            written = dict(zip(wave, pool.map(lambda n: write(n, frames[n], BUCKETS.get(n)), wave)))
            stored.update(written)
            downstream.overrides.update(written)
    counts = [(name, stored[name].count()) for name in MART_MODELS]
    return spark.createDataFrame(counts, "mart_name string, row_count bigint")
