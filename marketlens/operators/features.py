"""Feature tables for churn, lifetime value, delivery delay and product models.

These tables only prepare features. In the marts nothing is cut off at a point in
time: later reviews, deliveries and the global recency anchor all enter, so their
customer features are not free of leakage. ``customer_churn_snapshot`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import days_between, distinct_in_small_group, exact_mean, first_of_each, money, round_ratio
from marketlens.operators.finance import not_canceled

MONEY_TYPE = "decimal(18,2)"


def customer_order_behaviour(fct_orders: DataFrame) -> DataFrame:
    """Payment and delivery behaviour per person over all their order rows."""
    late = F.col("is_late_delivery")
    return fct_orders.groupBy("customer_id").agg(
        F.count_if(F.col("has_credit_card")).alias("credit_card_order_count"),
        F.count_if(F.col("has_boleto")).alias("boleto_order_count"),
        F.count_if(F.col("has_voucher")).alias("voucher_order_count"),
        exact_mean(F.col("max_payment_installments"), 2).alias("avg_payment_installments"),
        exact_mean(F.col("actual_delivery_days"), 2).alias("avg_actual_delivery_days"),
        exact_mean(F.col("delivery_delay_days"), 2).alias("avg_delivery_delay_days"),
        F.count_if(late).alias("late_delivery_count"),
        round_ratio(F.count_if(late), F.count(F.lit(1)), 4).alias("late_delivery_rate"),
    )


def fct_customer_features(
    customer_orders: DataFrame, customer_segments: DataFrame, fct_orders: DataFrame
) -> DataFrame:
    """Per-person churn and lifetime-value features.

    The RFM rows left-join the segment rows and the per-person behaviour on
    ``customer_id``. With the uncorrected inputs this multiplies rows as the
    legacy definitions do (``k`` addresses give ``k ** 4`` rows); with the
    corrected inputs there is one row per person.
    """
    segments = customer_segments.select(
        F.col("customer_id").alias("segment_customer_id"),
        "customer_state",
        "customer_segment",
    )
    behaviour = customer_order_behaviour(fct_orders).withColumnRenamed(
        "customer_id", "behaviour_customer_id"
    )
    joined = customer_orders.join(
        segments, F.col("customer_id") == F.col("segment_customer_id"), "left"
    ).join(behaviour, F.col("customer_id") == F.col("behaviour_customer_id"), "left")
    orders = F.col("order_count")
    return joined.select(
        "customer_id",
        "customer_state",
        "customer_segment",
        "recency_days",
        days_between(F.col("last_order_date"), F.col("first_order_date")).alias(
            "customer_lifespan_days"
        ),
        F.col("first_order_date").alias("meta_first_order_date"),
        F.col("last_order_date").alias("meta_last_order_date"),
        "order_count",
        "total_items_purchased",
        round_ratio(F.col("total_items_purchased"), orders, 2).alias("avg_items_per_order"),
        "total_spend",
        "avg_order_value",
        round_ratio(F.col("total_spend"), orders, 2, num_scale=2, as_type=MONEY_TYPE).alias(
            "avg_spend_per_order"
        ),
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_total_score",
        "avg_review_score",
        "is_repeat_customer",
        "credit_card_order_count",
        "boleto_order_count",
        "voucher_order_count",
        "avg_payment_installments",
        "avg_actual_delivery_days",
        "avg_delivery_delay_days",
        "late_delivery_count",
        "late_delivery_rate",
    )


def order_basket_features(product_items: DataFrame, corrected: bool) -> DataFrame:
    total_price = money(F.sum("price"))
    if corrected:
        avg_price = exact_mean(F.col("price"), 2, scale=2, as_type=MONEY_TYPE)
    else:
        avg_price = total_price
    return (
        product_items.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            distinct_in_small_group("seller_id").alias("seller_count"),
            distinct_in_small_group("product_category_name_english").alias("category_count"),
            total_price.alias("total_items_price"),
            avg_price.alias("avg_item_price"),
            money(F.sum("shipping_value")).alias("total_shipping_value"),
            exact_mean(F.col("product_weight_g"), 2).alias("avg_product_weight_g"),
            exact_mean(F.col("product_volume_cm3"), 2).alias("avg_product_volume_cm3"),
        )
    )


def fct_order_features(
    fct_orders: DataFrame, product_items: DataFrame, corrected: bool = False
) -> DataFrame:
    """Delay-prediction features and targets per delivered order.

    Basket features come from ``product_items``, the items joined to products. Uncorrected,
    ``avg_item_price`` is the item price *sum*, as the legacy definitions
    compute it; corrected, it is the mean.
    """
    delivered = fct_orders.where(F.col("order_status") == F.lit("delivered"))
    basket = order_basket_features(product_items, corrected)
    purchase = F.col("order_purchase_timestamp")
    return delivered.select(
        "order_id",
        "customer_id",
        purchase.alias("meta_order_purchase_timestamp"),
        "order_status",
        "customer_state",
        F.hour(purchase).cast("long").alias("order_hour"),
        F.dayofweek(purchase).cast("long").alias("order_day_of_week"),
        F.month(purchase).cast("long").alias("order_month"),
        F.year(purchase).cast("long").alias("order_year"),
        "total_payment_value",
        "max_payment_installments",
        "payment_type_count",
        "has_credit_card",
        "has_boleto",
        "has_voucher",
        "has_debit_card",
        "actual_delivery_days",
        "estimated_delivery_days",
        "delivery_delay_days",
        "is_late_delivery",
    ).join(basket, "order_id", "left").select(
        "order_id",
        "customer_id",
        "meta_order_purchase_timestamp",
        "order_status",
        "customer_state",
        "order_hour",
        "order_day_of_week",
        "order_month",
        "order_year",
        "item_count",
        "seller_count",
        "category_count",
        "total_items_price",
        "avg_item_price",
        "total_shipping_value",
        "avg_product_weight_g",
        "avg_product_volume_cm3",
        "total_payment_value",
        "max_payment_installments",
        "payment_type_count",
        "has_credit_card",
        "has_boleto",
        "has_voucher",
        "has_debit_card",
        "actual_delivery_days",
        "estimated_delivery_days",
        "delivery_delay_days",
        "is_late_delivery",
    )


def fct_product_features(
    dim_products: DataFrame,
    stg_items: DataFrame,
    fct_orders: DataFrame,
    product_reviews: DataFrame,
) -> DataFrame:
    """Per-product sales, price and review features; every product kept.

    Sales come from items of non-canceled orders and are NULL for unsold
    products. Review counts are summed over the product's monthly review rows
    (0 when none); the two review averages are unweighted means of the
    monthly rounded values.
    """
    orders = fct_orders.where(not_canceled()).select("order_id", "customer_id")
    sales = (
        stg_items.select("order_id", "product_id", "seller_id", "price", "shipping_value")
        .join(orders, "order_id")
        .withColumn("new_order", first_of_each("order_id", "product_id"))
        .groupBy("product_id")
        .agg(
            F.count_if("new_order").alias("total_orders"),
            F.count(F.lit(1)).alias("total_items_sold"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_distinct("seller_id").alias("seller_count"),
            money(F.sum("price")).alias("total_revenue"),
            exact_mean(F.col("price"), 2, scale=2, as_type=MONEY_TYPE).alias(
                "avg_selling_price"
            ),
            money(F.min("price")).alias("min_selling_price"),
            money(F.max("price")).alias("max_selling_price"),
            exact_mean(F.col("shipping_value"), 2, scale=2, as_type=MONEY_TYPE).alias(
                "avg_shipping_value"
            ),
        )
    )
    reviews = product_reviews.groupBy("product_id").agg(
        F.sum("review_count").alias("total_reviews"),
        exact_mean(F.col("avg_review_score"), 2, scale=2).alias("avg_review_score"),
        F.sum("positive_review_count").alias("positive_review_count"),
        F.sum("negative_review_count").alias("negative_review_count"),
        exact_mean(F.col("positive_review_rate"), 4, scale=4).alias(
            "avg_positive_review_rate"
        ),
    )
    zero = F.lit(0).cast("long")
    return (
        dim_products.join(sales, "product_id", "left")
        .join(reviews, "product_id", "left")
        .select(
            "product_id",
            "product_category_name_english",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
            "product_volume_cm3",
            "product_name_length",
            "product_description_length",
            "product_photos_qty",
            "total_orders",
            "total_items_sold",
            "unique_customers",
            "seller_count",
            "total_revenue",
            "avg_selling_price",
            "min_selling_price",
            "max_selling_price",
            "avg_shipping_value",
            F.coalesce(F.col("total_reviews"), zero).alias("total_reviews"),
            "avg_review_score",
            F.coalesce(F.col("positive_review_count"), zero).alias("positive_review_count"),
            F.coalesce(F.col("negative_review_count"), zero).alias("negative_review_count"),
            "avg_positive_review_rate",
        )
    )


def customer_churn_snapshot(
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    stg_payments: DataFrame,
    stg_reviews: DataFrame,
    as_of: dt.datetime,
    horizon_days: int = 180,
) -> DataFrame:
    """What was known of each buyer at the local time ``as_of``, and whether they bought again within ``horizon_days``.

    One row per person with an order before ``as_of``. Later purchases, deliveries and
    answers to reviews change ``bought_again`` and nothing else, so a model can learn from these rows
    without seeing the future. An order that stands several times counts once, with its earliest purchase.
    """
    now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    late = (F.col("order_delivered_customer_date") < now) & (
        F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    )
    accounts = stg_customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    orders = (
        stg_orders.join(accounts, "customer_id")
        .groupBy("order_id", "person")
        .agg(F.min("order_purchase_timestamp").alias("bought_at"), F.coalesce(F.bool_or(late), F.lit(False)).alias("late"))
    )
    payments = stg_payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    reviews = stg_reviews.where(F.col("review_answer_timestamp") < now).groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_count")
    )
    past = F.col("bought_at") < now
    known = orders.join(payments, "order_id", "left").join(reviews, "order_id", "left").groupBy(F.col("person").alias("customer_id")).agg(
        F.count_if(past).alias("order_count"),
        F.datediff(F.to_date(now), F.to_date(F.max(F.when(past, F.col("bought_at"))))).cast("long").alias("recency_days"),
        money(F.sum(F.when(past, F.col("paid")))).alias("total_spend"),
        F.count_if(past & F.col("late")).alias("late_delivery_count"),
        round_ratio(F.sum(F.when(past, F.col("score_sum"))), F.sum(F.when(past, F.col("score_count"))), 2).alias("avg_review_score"),
        F.bool_or(~past & (F.col("bought_at") < now + F.make_dt_interval(F.lit(horizon_days)))).alias("bought_again"),
    )
    return known.where(F.col("order_count") > 0)
