"""Monthly seller and category scorecards and review distributions.

Each scorecard joins line items to the order fact on ``order_id`` and then to
a dimension. Dimensions grow with the data, so no broadcast is forced:
Spark broadcasts by measured size and adaptive execution splits skewed
partitions (one seller or product may hold a large share of all items).
Projections are kept narrow before the joins so the shuffles carry only the
columns the aggregates read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import exact_mean, first_of_each, money, round_ratio
from marketlens.operators.finance import not_canceled, order_date_columns

MONEY_TYPE = "decimal(18,2)"


def _order_context(fct_orders: DataFrame, *extra: str) -> DataFrame:
    return fct_orders.select(
        "order_id",
        *order_date_columns("order_month", "order_year"),
        *extra,
    )


def _sales_measures() -> list[Column]:
    return [
        money(F.sum("price")).alias("total_revenue"),
        exact_mean(F.col("price"), 2, scale=2, as_type=MONEY_TYPE).alias("avg_item_price"),
        money(F.sum("shipping_value")).alias("total_shipping_value"),
    ]


def fct_seller_performance(
    stg_items: DataFrame, fct_orders: DataFrame, stg_sellers: DataFrame
) -> DataFrame:
    """Monthly seller scorecard over items of non-canceled orders.

    Volume and revenue use every item. Delivery and review measures use only
    items of orders with a single seller (weighted by item), and undelivered
    items stay in the late-rate denominator. The sums are made before a seller's
    place is looked up, so a seller with many items isn't joined in one task.
    """
    orders = _order_context(
        fct_orders.where(not_canceled()),
        "seller_count",
        "actual_delivery_days",
        "delivery_delay_days",
        "is_late_delivery",
        "avg_review_score",
    )
    items = stg_items.select("order_id", "seller_id", "price", "shipping_value")
    joined = items.join(orders, "order_id")
    single = F.col("seller_count") == 1
    review = F.col("avg_review_score")
    monthly = joined.groupBy("seller_id", "order_month", "order_year").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("item_count"),
        *_sales_measures(),
        exact_mean(F.when(single, F.col("actual_delivery_days")), 2).alias(
            "avg_delivery_days"
        ),
        exact_mean(F.when(single, F.col("delivery_delay_days")), 2).alias(
            "avg_delay_days"
        ),
        F.count_if(single & F.col("is_late_delivery")).alias("late_delivery_count"),
        round_ratio(
            F.count_if(single & F.col("is_late_delivery")), F.count_if(single), 4
        ).alias("late_delivery_rate"),
        exact_mean(F.when(single, review), 2, scale=2).alias("avg_review_score"),
        F.count_if(single & (review >= 4)).alias("positive_review_count"),
        F.count_if(single & (review <= 2)).alias("negative_review_count"),
    )
    places = ["seller_city", "seller_state"]
    keys = ["seller_id", *places, "order_month", "order_year"]
    located = monthly.join(stg_sellers.select("seller_id", *places), "seller_id")
    return located.select(*keys, *monthly.columns[3:])


def fct_category_performance(
    product_items: DataFrame, fct_orders: DataFrame, corrected: bool = False
) -> DataFrame:
    """Monthly category scorecard over items of non-canceled orders.

    ``product_items`` are the items joined to their products. They meet their orders last, so
    the orders of a group are counted where they lie.
    A NULL English category is one group. ``corrected=False`` reproduces the
    legacy definitions: late items divided by distinct orders, so the rate can
    exceed 1. ``corrected=True`` counts distinct late orders instead.
    """
    orders = _order_context(
        fct_orders.where(not_canceled()),
        "customer_id",
        "actual_delivery_days",
        "delivery_delay_days",
        "is_late_delivery",
        "avg_review_score",
    )
    items = product_items.select(
        "order_id", "product_category_name_english", "seller_id", "price", "shipping_value"
    )
    group = ["product_category_name_english", "order_month", "order_year"]
    joined = items.join(orders, "order_id").withColumn("new_order", first_of_each("order_id", *group))
    order_count = F.count_if("new_order")
    late = F.col("is_late_delivery")
    if corrected:
        late_count = F.count_distinct(F.when(late, F.col("order_id")))
    else:
        late_count = F.count_if(late)
    return joined.groupBy(*group).agg(
        order_count.alias("order_count"),
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        *_sales_measures(),
        exact_mean(F.col("actual_delivery_days"), 2).alias("avg_delivery_days"),
        exact_mean(F.col("delivery_delay_days"), 2).alias("avg_delay_days"),
        late_count.alias("late_delivery_count"),
        round_ratio(late_count, order_count, 4).alias("late_delivery_rate"),
        exact_mean(F.col("avg_review_score"), 2, scale=2).alias("avg_review_score"),
    )


def star_measures(score: Column | None = None) -> list[Column]:
    """The ten review-distribution measures shared by the review marts."""
    if score is None:
        score = F.col("review_score")
    positive = F.count_if(score >= 4)
    return [
        F.count("review_id").alias("review_count"),
        exact_mean(score, 2).alias("avg_review_score"),
        F.count_if(score == 5).alias("five_star_count"),
        F.count_if(score == 4).alias("four_star_count"),
        F.count_if(score == 3).alias("three_star_count"),
        F.count_if(score == 2).alias("two_star_count"),
        F.count_if(score == 1).alias("one_star_count"),
        positive.alias("positive_review_count"),
        F.count_if(score <= 2).alias("negative_review_count"),
        round_ratio(positive, F.count("review_id"), 4).alias("positive_review_rate"),
    ]


def fct_order_reviews(stg_reviews: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Star distribution of reviews of delivered orders per purchase month and state."""
    orders = _order_context(
        fct_orders.where(F.col("order_status") == F.lit("delivered")), "customer_state"
    )
    reviews = stg_reviews.select("review_id", "order_id", "review_score")
    return (
        reviews.join(orders, "order_id")
        .groupBy("order_month", "order_year", "customer_state")
        .agg(*star_measures())
    )


def fct_product_reviews(
    stg_reviews: DataFrame,
    fct_orders: DataFrame,
    stg_items: DataFrame,
    dim_products: DataFrame,
) -> DataFrame:
    """Star distribution per product and purchase month.

    Only delivered orders with exactly one item count, so an order holding two
    units of one product is left out. Reviews are counted before a product's
    category is looked up, so a popular product isn't joined in one task.
    """
    orders = _order_context(
        fct_orders.where(
            (F.col("order_status") == F.lit("delivered")) & (F.col("item_count") == 1)
        )
    )
    reviews = stg_reviews.select("review_id", "order_id", "review_score")
    items = stg_items.select("order_id", "product_id")
    monthly = (
        reviews.join(orders, "order_id")
        .join(items, "order_id")
        .groupBy("product_id", "order_month", "order_year")
        .agg(*star_measures())
    )
    # Every row of the dimension counts a product's reviews once; means and rates don't change.
    category = ["product_id", "product_category_name_english"]
    products = dim_products.groupBy(*category).agg(F.count(F.lit(1)).alias("dimension_rows"))
    measures = [
        F.col(name)
        if name in ("avg_review_score", "positive_review_rate")
        else (F.col(name) * F.col("dimension_rows")).alias(name)
        for name in monthly.columns[3:]
    ]
    return monthly.join(products, "product_id").select(
        *category, "order_month", "order_year", *measures
    )


def fct_deliveries(fct_orders: DataFrame) -> DataFrame:
    """Delivery timeline of every order, undelivered and canceled ones included."""
    return fct_orders.select(
        *order_date_columns("order_date", "order_month", "order_year"),
        "order_id",
        "customer_id",
        "customer_state",
        "customer_city",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "actual_delivery_days",
        "estimated_delivery_days",
        "delivery_delay_days",
        "delivery_status",
        "is_delivered",
        "is_late_delivery",
    )
