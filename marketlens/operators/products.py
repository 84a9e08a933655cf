"""Product dimension: English category and volume per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def int_products_with_category(
    stg_products: DataFrame, stg_translation: DataFrame
) -> DataFrame:
    """Staged products with the English category name and the volume in cm³.

    Left join on the exact local category name: a name translated twice gives
    its products two rows; an untranslated or NULL category gives NULL, with
    no fallback to the local name. The translation table is small and fixed,
    so Spark broadcasts it by size without a hint.
    """
    joined = stg_products.join(stg_translation, "product_category_name", "left")
    return joined.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        (
            F.col("product_length_cm")
            * F.col("product_height_cm")
            * F.col("product_width_cm")
        ).alias("product_volume_cm3"),
    )


def dim_products(products_with_category: DataFrame) -> DataFrame:
    """Product dimension: the categorised products, unchanged."""
    return products_with_category


ITEM_ATTRIBUTES = ("product_category_name_english", "product_weight_g", "product_volume_cm3")


def items_with_products(stg_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Every staged item with ``products``: what the dimension holds of its product, as a list.

    The list is NULL for an unknown product, and has several entries if the product stands several times.
    """
    known = dim_products.groupBy("product_id").agg(F.collect_list(F.struct(*ITEM_ATTRIBUTES)).alias("products"))
    return stg_items.join(known, "product_id", "left").select(*stg_items.columns, "products")


def items_of_known_products(items_with_products: DataFrame) -> DataFrame:
    """The items joined to the product dimension, one row per item and product row."""
    return items_with_products.select("*", F.inline("products")).drop("products")
