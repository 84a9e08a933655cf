"""ZIP centroids and great-circle distances between buyers and sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import exact_mean, round_ratio

EARTH_RADIUS_KM = 6371.0


def zip_centroids(stg_geolocation: DataFrame) -> DataFrame:
    """Mean coordinate of each ZIP prefix, over every observed row.

    ``city`` is the most frequent non-NULL city of the prefix, ties to the
    smallest text in code-point order. Counting per (prefix, city) first
    keeps a prefix with very many rows from weighing on one task.
    """
    geo = stg_geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
        F.col("geolocation_city").alias("city"),
    )
    per_city = geo.groupBy("zip_code_prefix", "city").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("lat").alias("lat_sum"),
        F.count("lat").alias("lat_n"),
        F.sum("lng").alias("lng_sum"),
        F.count("lng").alias("lng_n"),
    )
    city_rank = F.when(
        F.col("city").isNotNull(), F.struct((-F.col("points")).alias("p"), F.col("city"))
    )
    return per_city.groupBy("zip_code_prefix").agg(
        F.sum("points").cast("long").alias("points"),
        (F.sum("lat_sum") / F.sum("lat_n")).alias("lat"),
        (F.sum("lng_sum") / F.sum("lng_n")).alias("lng"),
        F.min_by(F.col("city"), city_rank).alias("city"),
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km, from degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    # Rounding can lift opposite points above 1; a null stays null.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(a > 1, F.lit(1.0)).otherwise(F.sqrt(a)))


def order_seller_distance(
    stg_items: DataFrame,
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    stg_sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Distance between the buyer's and the seller's ZIP centroid per order and seller.

    One row per distinct (order, seller) of items whose order exists. The
    distance is NULL when the account, the seller or a centroid is missing.
    """
    order_accounts = stg_orders.groupBy("order_id").agg(
        F.max("customer_id").alias("account_id")
    )
    pairs = (
        stg_items.select("order_id", "seller_id")
        .distinct()
        .join(order_accounts, "order_id")
    )
    accounts = stg_customers.select(
        F.col("customer_id").alias("account_id"),
        F.col("customer_zip_code_prefix").alias("customer_zip"),
    )
    sellers = stg_sellers.select(
        "seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")
    )
    buyer_centre = centroids.select(
        F.col("zip_code_prefix").alias("customer_zip"),
        F.col("lat").alias("c_lat"),
        F.col("lng").alias("c_lng"),
    )
    seller_centre = centroids.select(
        F.col("zip_code_prefix").alias("seller_zip"),
        F.col("lat").alias("s_lat"),
        F.col("lng").alias("s_lng"),
    )
    joined = (
        pairs.join(accounts.join(buyer_centre, "customer_zip", "left"), "account_id", "left")
        .join(sellers.join(seller_centre, "seller_zip", "left"), "seller_id", "left")
    )
    return joined.select(
        "order_id",
        "seller_id",
        "customer_zip",
        "seller_zip",
        haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")).alias(
            "distance_km"
        ),
    )


def delivery_distance_bands(
    distances: DataFrame, fct_orders: DataFrame, band_km: int = 250
) -> DataFrame:
    """Delivery time and lateness by buyer-seller distance band.

    ``distances`` has one row per (order, seller) with ``distance_km``
    (see ``order_seller_distance``). Bands are ``band_km`` wide and named by
    their lower bound; pairs without a distance form the NULL band. Over
    delivered orders: ``pairs`` = order-seller pairs, ``orders`` = distinct
    orders, ``avg_delivery_days`` = r2 mean, ``late_rate`` = r4 share of
    pairs with a known outcome that were late.
    """
    orders = fct_orders.where(F.col("is_delivered")).select(
        "order_id", "actual_delivery_days", "is_late_delivery"
    )
    # An order exported twice is one order; the longer delivery counts.
    orders = orders.groupBy("order_id").agg(
        F.max("actual_delivery_days").alias("actual_delivery_days"),
        F.max("is_late_delivery").alias("is_late_delivery"),
    )
    band = (F.floor(F.col("distance_km") / band_km) * band_km).cast("long")
    late = F.col("is_late_delivery")
    return (
        distances.join(orders, "order_id")
        .groupBy(band.alias("distance_band_km"))
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_distinct("order_id").alias("orders"),
            exact_mean(F.col("actual_delivery_days"), 2).alias("avg_delivery_days"),
            round_ratio(F.count_if(late), F.count(late), 4).alias("late_rate"),
        )
    )
