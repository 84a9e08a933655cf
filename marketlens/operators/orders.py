"""Order-grain roll-ups and the central order fact.

Payments, items and reviews are each reduced to one row per ``order_id``
before any join (partial aggregation happens map-side, so an order with very
many rows never lands whole in one task), then attached to the orders. Accounts
are looked up first, while the rows are narrow; the three ``order_id`` joins that follow
share one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import days_between, distinct_in_small_group, exact_mean, money

# Payment type names tested by the method flags, in flag order. The valid name
# of card payments is 'credit_card'; the legacy definitions test 'credit card'.
CREDIT_CARD_AS_WRITTEN = "credit card"
CREDIT_CARD_VALID = "credit_card"

PAYMENT_MEASURES = (
    "total_payment_value",
    "max_payment_installments",
    "payment_type_count",
    "has_credit_card",
    "has_boleto",
    "has_voucher",
    "has_debit_card",
)
BASKET_MEASURES = (
    "item_count",
    "seller_count",
    "total_items_price",
    "total_shipping_value",
    "total_order_value",
    "earliest_shipping_limit_date",
)
REVIEW_MEASURES = (
    "review_count",
    "avg_review_score",
    "min_review_score",
    "max_review_score",
    "first_review_date",
    "last_review_answer_timestamp",
)
ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def payments_per_order(stg_payments: DataFrame, corrected: bool = False) -> DataFrame:
    """One row per ``order_id`` of the payments with totals and method flags."""
    card = CREDIT_CARD_VALID if corrected else CREDIT_CARD_AS_WRITTEN
    ptype = F.col("payment_type")
    return stg_payments.groupBy("order_id").agg(
        money(F.sum("payment_value")).alias("total_payment_value"),
        F.max("payment_installments").alias("max_payment_installments"),
        distinct_in_small_group(ptype).alias("payment_type_count"),
        F.bool_or(ptype == F.lit(card)).alias("has_credit_card"),
        F.bool_or(ptype == F.lit("boleto")).alias("has_boleto"),
        F.bool_or(ptype == F.lit("voucher")).alias("has_voucher"),
        F.bool_or(ptype == F.lit("debit_card")).alias("has_debit_card"),
    )


def int_orders_with_payments(
    stg_orders: DataFrame, stg_payments: DataFrame, corrected: bool = False
) -> DataFrame:
    """Every staged order with its payment totals and payment-method flags.

    An order without payments has NULL in all seven measures; payments of
    unknown orders vanish. ``corrected=False`` reproduces the legacy definitions,
    whose credit-card flag tests the misspelt type ``'credit card'`` and so is
    never true on valid data; ``corrected=True`` tests ``'credit_card'``.
    Further columns of the orders are kept.
    """
    per_order = payments_per_order(stg_payments, corrected)
    return stg_orders.join(per_order, "order_id", "left").select(*stg_orders.columns, *PAYMENT_MEASURES)


def orders_with_person(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Every staged order with the person and address of its account, NULL where it is NULL or unknown."""
    accounts = stg_customers.select(
        F.col("customer_id").alias("account_id"),
        F.col("customer_unique_id").alias("person_id"),
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )
    return stg_orders.join(accounts, F.col("customer_id") == F.col("account_id"), "left").drop("account_id")


def int_orders_with_items(stg_items: DataFrame) -> DataFrame:
    """One basket row per ``order_id`` of the items, unknown orders included."""
    return stg_items.groupBy("order_id").agg(
        F.count("order_item_id").alias("item_count"),
        distinct_in_small_group("seller_id").alias("seller_count"),
        money(F.sum("price")).alias("total_items_price"),
        money(F.sum("shipping_value")).alias("total_shipping_value"),
        money(F.sum(F.col("price") + F.col("shipping_value"))).alias("total_order_value"),
        F.min("shipping_limit_date").alias("earliest_shipping_limit_date"),
    )


def int_orders_with_reviews(stg_reviews: DataFrame) -> DataFrame:
    """One review summary per ``order_id`` of the reviews, unknown orders included."""
    return stg_reviews.groupBy("order_id").agg(
        F.count("review_id").alias("review_count"),
        exact_mean(F.col("review_score"), 2).alias("avg_review_score"),
        F.min("review_score").alias("min_review_score"),
        F.max("review_score").alias("max_review_score"),
        F.min("review_creation_date").alias("first_review_date"),
        F.max("review_answer_timestamp").alias("last_review_answer_timestamp"),
    )


def delivery_status(delay_days: Column) -> Column:
    return (
        F.when(delay_days < 0, "early")
        .when(delay_days == 0, "on_time")
        .when(delay_days > 0, "late")
        .otherwise("unknown")
    )


def int_orders_enriched(
    orders_with_payments: DataFrame,
    orders_with_items: DataFrame,
    orders_with_reviews: DataFrame,
) -> DataFrame:
    """Each order with its person, address, roll-ups and delivery timing.

    ``orders_with_payments`` also holds the columns of ``orders_with_person``.
    ``customer_id`` becomes the account's ``customer_unique_id`` (the person);
    an order whose account is NULL or unknown keeps NULL person and address.
    Only ``review_count`` turns NULL into 0. Day counts are midnights crossed
    between local dates.
    """
    joined = orders_with_payments.join(orders_with_items, "order_id", "left").join(
        orders_with_reviews, "order_id", "left"
    )
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    delay = days_between(delivered, estimate)
    return joined.select(
        "order_id",
        F.col("person_id").alias("customer_id"),
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "order_status",
        *ORDER_TIMES,
        *PAYMENT_MEASURES,
        *BASKET_MEASURES,
        F.coalesce(F.col("review_count"), F.lit(0).cast("long")).alias("review_count"),
        *REVIEW_MEASURES[1:],
        days_between(delivered, purchase).alias("actual_delivery_days"),
        days_between(estimate, purchase).alias("estimated_delivery_days"),
        delay.alias("delivery_delay_days"),
        delivery_status(delay).alias("delivery_status"),
    )


def fct_orders(orders_enriched: DataFrame) -> DataFrame:
    """Central order fact: enriched orders with delivered, late and reviewed flags.

    ``is_delivered`` compares the status exactly (NULL status gives NULL);
    ``is_late_delivery`` is NULL when the delay is unknown.
    """
    return orders_enriched.select(
        "order_id",
        "customer_id",
        "customer_city",
        "customer_state",
        "customer_zip_code_prefix",
        "order_status",
        *ORDER_TIMES,
        *PAYMENT_MEASURES,
        *BASKET_MEASURES,
        *REVIEW_MEASURES,
        "actual_delivery_days",
        "estimated_delivery_days",
        "delivery_delay_days",
        "delivery_status",
        (F.col("order_status") == F.lit("delivered")).alias("is_delivered"),
        (F.col("delivery_delay_days") > 0).alias("is_late_delivery"),
        (F.col("review_count") > 0).alias("has_review"),
    )
