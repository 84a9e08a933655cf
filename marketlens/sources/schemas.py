"""Declared schemas of the nine raw extracts and the marketing-spend seed.

Every field is nullable so that source checks can see bad rows. Times are UTC
instants. ZIP prefixes are integers, as the extracts deliver them (leading
zeros are already lost there).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
}


def schema_of(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type"`` with the four types used here."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

ORDERS_SCHEMA = schema_of(
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp, order_approved_at timestamp, "
    "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, "
    "order_estimated_delivery_date timestamp"
)
ORDER_ITEMS_SCHEMA = schema_of(
    "order_id string, order_item_id bigint, product_id string, seller_id string, "
    "shipping_limit_date timestamp, price double, freight_value double"
)
ORDER_PAYMENTS_SCHEMA = schema_of(
    "order_id string, payment_sequential bigint, payment_type string, "
    "payment_installments bigint, payment_value double"
)
ORDER_REVIEWS_SCHEMA = schema_of(
    "review_id string, order_id string, review_score bigint, review_comment_title string, "
    "review_comment_message string, review_creation_date timestamp, "
    "review_answer_timestamp timestamp"
)
CUSTOMERS_SCHEMA = schema_of(
    "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
    "customer_city string, customer_state string"
)
PRODUCTS_SCHEMA = schema_of(
    "product_id string, product_category_name string, product_name_lenght bigint, "
    "product_description_lenght bigint, product_photos_qty bigint, product_weight_g bigint, "
    "product_length_cm bigint, product_height_cm bigint, product_width_cm bigint"
)
SELLERS_SCHEMA = schema_of(
    "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string"
)
GEOLOCATION_SCHEMA = schema_of(
    "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
    "geolocation_city string, geolocation_state string"
)
TRANSLATION_SCHEMA = schema_of(
    "product_category_name string, product_category_name_english string"
)
SEED_SCHEMA = schema_of("month string, channel string, spend_brl bigint")

# Raw table name -> declared schema. The names are those of the extracts.
RAW_SCHEMAS: dict[str, StructType] = {
    "purchase_orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
    "order_payments": ORDER_PAYMENTS_SCHEMA,
    "order_reviews": ORDER_REVIEWS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "sellers": SELLERS_SCHEMA,
    "geolocation": GEOLOCATION_SCHEMA,
    "product_category_name_translation": TRANSLATION_SCHEMA,
}
RAW_TABLES = tuple(RAW_SCHEMAS)
