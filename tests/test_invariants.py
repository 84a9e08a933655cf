"""Laws that hold between marts, and results that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans.lineage import Lineage
from marketlens.sources import RawTables
from support import compare_rows, data_dir


def test_results_do_not_depend_on_partition_count(spark):
    folder = data_dir("sf0.001")
    names = ("fct_customer_orders", "fct_category_performance", "top_sellers_by_month", "cohort_retention")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {n: getattr(jobs, n)(spark, folder) for n in names}
            results[parts] = {n: (df.columns, df.collect()) for n, df in results[parts].items()}
        for n in names:
            cols, rows = results["3"][n]
            cols11, rows11 = results["11"][n]
            assert compare_rows(cols, rows, cols11, rows11) == []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_revenue_gmv_equals_payments_of_kept_orders(spark):
    models = Lineage(RawTables(spark, data_dir("sf0.01")))
    gmv = models.fct_revenue.agg(F.sum("gmv")).first()[0]
    kept = models.fct_orders.where(
        F.col("order_status").isNotNull() & (F.col("order_status") != "canceled")
    )
    payments = kept.agg(F.sum("total_payment_value")).first()[0]
    assert gmv == payments


def test_star_counts_add_up(spark):
    models = Lineage(RawTables(spark, data_dir("sf0.01")))
    for df in (models.fct_order_reviews, models.fct_product_reviews):
        stars = sum(F.col(f"{w}_star_count") for w in ("one", "two", "three", "four", "five"))
        bad = df.where(stars > F.col("review_count")).count()
        assert bad == 0


def test_item_revenue_agrees_across_scorecards(spark):
    models = Lineage(RawTables(spark, data_dir("sf0.01")))
    seller = models.fct_seller_performance.agg(F.sum("total_revenue")).first()[0]
    category = models.fct_category_performance.agg(F.sum("total_revenue")).first()[0]
    product = models.fct_product_features.agg(F.sum("total_revenue")).first()[0]
    # Orphan sellers, products or repeated translations make these differ;
    # they are all sums over items of non-canceled orders otherwise.
    items = (
        models.stg_order_items.join(
            models.fct_orders.where(F.col("order_status").isNotNull() & (F.col("order_status") != "canceled")),
            "order_id",
        )
    )
    known_sellers = items.join(models.stg_sellers.select("seller_id"), "seller_id")
    assert seller == known_sellers.agg(F.sum("price")).first()[0]
    known_products = items.join(models.dim_products.select("product_id"), "product_id")
    assert category == known_products.agg(F.sum("price")).first()[0]
    assert product == category


def test_order_fact_keeps_the_enriched_rows(spark):
    models = Lineage(RawTables(spark, data_dir("odd")))
    facts = models.fct_orders.groupBy("order_id").count()
    enriched = models.int_orders_enriched.groupBy("order_id").count()
    assert facts.exceptAll(enriched).count() == 0 and enriched.exceptAll(facts).count() == 0


def test_cohort_month_zero_is_the_whole_cohort(spark):
    df = jobs.cohort_retention(spark, data_dir("sf0.01"))
    assert df.where((F.col("months_since") == 0) & (F.col("active_persons") != F.col("cohort_size"))).count() == 0


def test_category_shares_sum_to_one(spark):
    df = jobs.category_revenue_share(spark, data_dir("sf0.01"))
    sums = df.groupBy("order_month").agg(F.sum("revenue_share").alias("s")).collect()
    assert all(abs(r.s - 1) < 0.01 for r in sums if r.s is not None)
