"""Staging: row-wise cleaning of each raw table.

Every staging function keeps every input row (no filtering, no
deduplication) and only renames, casts or converts columns, so Catalyst folds
it into whatever reads it and prunes unused columns down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import local_time, round_money
from marketlens.functions.calendar import LOCAL_ZONE

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def stg_orders(orders: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Ids and status unchanged; the five UTC instants as local wall-clock times."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[local_time(F.col(c), zone).alias(c) for c in ORDER_TIMES],
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Money rounded to cents; freight renamed ``shipping_value``.

    ``shipping_limit_date`` stays a UTC instant.
    """
    return order_items.select(
        "order_id",
        F.col("order_item_id").cast("long").alias("order_item_id"),
        "product_id",
        "seller_id",
        "shipping_limit_date",
        round_money(F.col("price")).alias("price"),
        round_money(F.col("freight_value")).alias("shipping_value"),
    )


def stg_order_payments(order_payments: DataFrame) -> DataFrame:
    """Integer sequence and installments, payment value in cents; types untouched."""
    return order_payments.select(
        "order_id",
        F.col("payment_sequential").cast("long").alias("payment_sequential"),
        "payment_type",
        F.col("payment_installments").cast("long").alias("payment_installments"),
        round_money(F.col("payment_value")).alias("payment_value"),
    )


def stg_order_reviews(order_reviews: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Ids, score and texts byte for byte; both times as local wall-clock times."""
    return order_reviews.select(
        "review_id",
        "order_id",
        F.col("review_score").cast("long").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        local_time(F.col("review_creation_date"), zone).alias("review_creation_date"),
        local_time(F.col("review_answer_timestamp"), zone).alias(
            "review_answer_timestamp"
        ),
    )


def _zip_text(col: str) -> Column:
    return F.col(col).cast("long").cast("string").alias(col)


def stg_customers(customers: DataFrame) -> DataFrame:
    """ZIP prefix as decimal text; city and state lower-cased, not trimmed."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        _zip_text("customer_zip_code_prefix"),
        F.lower("customer_city").alias("customer_city"),
        F.lower("customer_state").alias("customer_state"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """ZIP prefix as decimal text; city and state lower-cased, not trimmed."""
    return sellers.select(
        "seller_id",
        _zip_text("seller_zip_code_prefix"),
        F.lower("seller_city").alias("seller_city"),
        F.lower("seller_state").alias("seller_state"),
    )


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    """ZIP prefix as text, coordinates kept, city and state lower-cased."""
    return geolocation.select(
        _zip_text("geolocation_zip_code_prefix"),
        "geolocation_lat",
        "geolocation_lng",
        F.lower("geolocation_city").alias("geolocation_city"),
        F.lower("geolocation_state").alias("geolocation_state"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """The two misspelt ``*_lenght`` columns renamed to ``*_length``."""
    return products.select(
        "product_id",
        "product_category_name",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def stg_product_category_name_translation(translation: DataFrame) -> DataFrame:
    """Local and English category names, every row kept."""
    return translation.select("product_category_name", "product_category_name_english")
