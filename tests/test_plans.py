"""Physical plans stay in the JVM, push work to the scans and avoid single-task steps."""

from __future__ import annotations

import pytest

from marketlens import jobs
from support import data_dir

MARTS = (
    "fct_orders",
    "fct_revenue",
    "fct_payments",
    "fct_deliveries",
    "fct_seller_performance",
    "fct_category_performance",
    "fct_order_reviews",
    "fct_product_reviews",
    "fct_order_features",
    "fct_product_features",
    "fct_customer_orders",
    "dim_customers",
    "fct_customer_features",
    "fct_cac_payback",
    "top_products_by_revenue",
    "top_sellers_by_month",
    "cohort_retention",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MARTS)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = jobs.fct_order_reviews(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan.replace("\n", " ")
    # Only the review columns the mart reads are scanned.
    assert "ReadSchema: struct<review_id:string,order_id:string,review_score:bigint>" in plan


def test_rfm_scores_use_no_unpartitioned_window(spark):
    plan = _plan(jobs.fct_customer_orders(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


def test_bucketed_order_fact_is_joined_without_reshuffling(spark, scratch_dir):
    from marketlens.plans.lineage import Lineage
    from marketlens.sources import RawTables
    from marketlens.sources.publish import ensure_namespace, replace_table

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = RawTables(spark, data_dir("sf0.001"))
        ensure_namespace(spark, "plan_check", scratch_dir)
        stored = replace_table(
            Lineage(raw).fct_orders, f"{scratch_dir}/fct_orders", "fct_orders", "plan_check", "order_id"
        )
        df = Lineage(raw, overrides={"fct_orders": stored}).fct_seller_performance
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        final = plan.split("== Initial Plan ==")[0]
        assert "plan_check.fct_orders" in final
        # Only the item side is shuffled on order_id; the bucketed fact is not.
        assert final.count("Exchange hashpartitioning(order_id") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", ["fct_seller_performance", "fct_product_reviews"])
def test_scorecards_are_summed_before_the_dimension_is_joined(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # Parents come first in the plan's text.
    assert plan.index("Join Inner") < plan.index("Aggregate")


def test_grouped_top_k_limits_rows_before_the_shuffle(spark):
    assert "WindowGroupLimit" in _plan(jobs.top_sellers_by_month(spark, data_dir("sf0.001")))


def test_order_features_move_no_rows_once_items_are_stored_with_products(spark, scratch_dir):
    from marketlens.plans.lineage import Lineage
    from marketlens.sources import RawTables
    from marketlens.sources.publish import ensure_namespace, replace_table

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = RawTables(spark, data_dir("sf0.001"))
        ensure_namespace(spark, "item_plan_check", scratch_dir)
        stored = {
            name: replace_table(Lineage(raw).model(name), f"{scratch_dir}/{name}", name, "item_plan_check", "order_id")
            for name in ("fct_orders", "items_with_products")
        }
        df = Lineage(raw, overrides=stored).fct_order_features
        assert df.count() == jobs.fct_order_features(spark, data_dir("sf0.001")).count()
        assert "Exchange" not in _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_wide_orders_are_shuffled_once_by_order(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        plan = _plan(jobs.fct_orders(spark, data_dir("sf0.001")).repartition(parts, "order_id"))
        # Orders, payments, items and reviews; orders and accounts meet before that.
        assert plan.count("Exchange hashpartitioning(order_id") == 4
        assert plan.count("Exchange hashpartitioning(") == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
