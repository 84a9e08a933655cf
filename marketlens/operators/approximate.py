"""Approximate distinct counts and quantiles with stated error bounds.

These use Spark's mergeable sketches (DataSketches HyperLogLog for distinct
counts, Greenwald-Khanna summaries for quantiles), which aggregate map-side
and merge, so a huge or skewed group costs a bounded sketch instead of a
sort or a distinct shuffle. The HyperLogLog sketch keeps a list of hashed
coupons while a group is small, so small groups are counted almost exactly
rather than through colliding registers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.finance import not_canceled, order_date_columns

MONEY_TYPE = "decimal(18,2)"


def approx_distinct_customers_by_category_month(
    stg_items: DataFrame,
    fct_orders: DataFrame,
    dim_products: DataFrame,
    lg_config_k: int = 14,
) -> DataFrame:
    """Estimated distinct persons per English category and purchase month.

    Same rows and groups as the category scorecard. ``lg_config_k`` sets the
    sketch size (2 ** k registers); 14 gives a relative standard error of
    about 0.8%, well inside 5%. ``item_count`` is exact.
    """
    orders = fct_orders.where(not_canceled()).select(
        "order_id", "customer_id", *order_date_columns("order_month")
    )
    products = dim_products.select("product_id", "product_category_name_english")
    joined = stg_items.select("order_id", "product_id").join(orders, "order_id").join(
        products, "product_id"
    )
    return joined.groupBy("product_category_name_english", "order_month").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
        .cast("double")
        .alias("customers_estimate"),
    )


def approx_delivery_days_quantiles(
    fct_deliveries: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per state.

    Over delivered orders with a delivery date. The rank error is at most
    ``deliveries / accuracy``.
    """
    days = F.col("actual_delivery_days")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (
        fct_deliveries.where(F.col("is_delivered") & days.isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
        .select(
            "customer_state",
            "deliveries",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def approx_spend_quartile_bounds(
    customers_with_orders: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartile boundaries of lifetime spend over persons with spend."""
    spend = F.col("total_spend")
    q = F.percentile_approx(spend, [0.25, 0.5, 0.75], accuracy)
    return (
        customers_with_orders.where(spend.isNotNull())
        .agg(F.count(F.lit(1)).alias("persons"), q.alias("q"))
        .select(
            "persons",
            F.col("q")[0].cast(MONEY_TYPE).alias("q25"),
            F.col("q")[1].cast(MONEY_TYPE).alias("q50"),
            F.col("q")[2].cast(MONEY_TYPE).alias("q75"),
        )
    )
