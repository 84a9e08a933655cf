"""Runnable jobs: each takes a Spark session and the folder of raw tables.

Every function here reads the raw Parquet extracts of ``source_dir`` (one
``<table>.parquet`` per raw table, see ``marketlens.sources.RawTables``),
builds the models it needs through ``marketlens.plans.lineage.Lineage`` and
returns the result as a DataFrame. Most results are lazy; nothing is
collected. Jobs that write tables (loads, rebuilds, maintenance, streams)
take a target folder and, without one, write to a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import approximate, attribution, baskets, churn, cities, customers, features, geo, grains, marketing, prediction, pricing, quality, recommendations, reports
from marketlens.operators.customers import spend_quartiles
from marketlens.plans import build, maintenance, privacy, refresh
from marketlens.plans.lineage import Lineage
from marketlens.session import output_folder, use_utc
from marketlens.sources import ingest
from marketlens.sources.tables import RawTables
from marketlens.sources.versions import read_table
from marketlens.streaming import intake, reconciliation

FRESHNESS_AS_OF = dt.datetime(2023, 9, 15, tzinfo=dt.timezone.utc)
SNAPSHOT_AS_OF = dt.datetime(2023, 3, 1)


def lineage(spark: SparkSession, source_dir: str, corrected: bool = False) -> Lineage:
    """The model graph over the raw tables of ``source_dir`` (session pinned to UTC)."""
    use_utc(spark)
    return Lineage(RawTables(spark, source_dir), corrected=corrected)


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    raw = RawTables(spark, source_dir)
    names = (
        "purchase_orders",
        "order_items",
        "order_payments",
        "order_reviews",
        "customers",
        "products",
        "sellers",
        "geolocation",
        "product_category_name_translation",
    )
    return {n: raw.read(n) for n in names}


# Staging
def stg_orders(spark, source_dir):
    return lineage(spark, source_dir).stg_orders


def stg_order_items(spark, source_dir):
    return lineage(spark, source_dir).stg_order_items


def stg_order_payments(spark, source_dir):
    return lineage(spark, source_dir).stg_order_payments


def stg_order_reviews(spark, source_dir):
    return lineage(spark, source_dir).stg_order_reviews


def stg_customers(spark, source_dir):
    return lineage(spark, source_dir).stg_customers


def stg_sellers(spark, source_dir):
    return lineage(spark, source_dir).stg_sellers


def stg_geolocation(spark, source_dir):
    return lineage(spark, source_dir).stg_geolocation


def stg_products(spark, source_dir):
    return lineage(spark, source_dir).stg_products


def stg_product_category_name_translation(spark, source_dir):
    return lineage(spark, source_dir).stg_product_category_name_translation


# Intermediate
def int_orders_with_payments(spark, source_dir):
    return lineage(spark, source_dir).int_orders_with_payments


def int_orders_with_payments_corrected(spark, source_dir):
    return lineage(spark, source_dir, corrected=True).int_orders_with_payments


def int_orders_with_items(spark, source_dir):
    return lineage(spark, source_dir).int_orders_with_items


def int_orders_with_reviews(spark, source_dir):
    return lineage(spark, source_dir).int_orders_with_reviews


def int_orders_enriched(spark, source_dir):
    return lineage(spark, source_dir).int_orders_enriched


def int_products_with_category(spark, source_dir):
    return lineage(spark, source_dir).int_products_with_category


def int_customers_with_orders(spark, source_dir):
    return lineage(spark, source_dir).int_customers_with_orders


def int_customers_with_orders_corrected(spark, source_dir):
    return lineage(spark, source_dir, corrected=True).int_customers_with_orders


def global_ntile(spark, source_dir):
    """Exact spend quartile of every person-address lifetime row."""
    return spend_quartiles(lineage(spark, source_dir).int_customers_with_orders)


# Marts
def fct_orders(spark, source_dir):
    return lineage(spark, source_dir).fct_orders


def dim_products(spark, source_dir):
    return lineage(spark, source_dir).dim_products


def fct_customer_orders(spark, source_dir):
    return lineage(spark, source_dir).fct_customer_orders


def fct_customer_orders_corrected(spark, source_dir):
    return lineage(spark, source_dir, corrected=True).fct_customer_orders


def dim_customers(spark, source_dir):
    return lineage(spark, source_dir).dim_customers


def dim_customers_corrected(spark, source_dir):
    return lineage(spark, source_dir, corrected=True).dim_customers


def fct_revenue(spark, source_dir):
    return lineage(spark, source_dir).fct_revenue


def fct_payments(spark, source_dir):
    return lineage(spark, source_dir).fct_payments


def fct_cac_payback(spark, source_dir):
    return lineage(spark, source_dir).fct_cac_payback


def fct_cac_payback_corrected(spark, source_dir):
    return lineage(spark, source_dir, corrected=True).fct_cac_payback


def fct_deliveries(spark, source_dir):
    return lineage(spark, source_dir).fct_deliveries


def fct_seller_performance(spark, source_dir):
    return lineage(spark, source_dir).fct_seller_performance


def fct_category_performance(spark, source_dir):
    return lineage(spark, source_dir).fct_category_performance


def fct_category_performance_corrected(spark, source_dir):
    return lineage(spark, source_dir, corrected=True).fct_category_performance


def fct_order_reviews(spark, source_dir):
    return lineage(spark, source_dir).fct_order_reviews


def fct_product_reviews(spark, source_dir):
    return lineage(spark, source_dir).fct_product_reviews


def fct_customer_features(spark, source_dir):
    return lineage(spark, source_dir).fct_customer_features


def fct_customer_features_corrected(spark, source_dir):
    return lineage(spark, source_dir, corrected=True).fct_customer_features


def fct_order_features(spark, source_dir):
    return lineage(spark, source_dir).fct_order_features


def fct_order_features_corrected(spark, source_dir):
    """The legacy features with the average item price as a mean; nothing else changes."""
    lin = lineage(spark, source_dir)
    return features.fct_order_features(lin.fct_orders, lin.stg_order_items, lin.dim_products, corrected=True)


def fct_product_features(spark, source_dir):
    return lineage(spark, source_dir).fct_product_features


# Reports
def rfm_segment_summary(spark, source_dir):
    lin = lineage(spark, source_dir, corrected=True)
    segments = lin.dim_customers.select("customer_id", "customer_segment")
    people = lin.fct_customer_orders.select("customer_id", "total_spend", "order_count")
    return reports.rfm_segment_summary(people.join(segments, "customer_id"))


def seller_customer_state_flows(spark, source_dir):
    lin = lineage(spark, source_dir)
    return reports.seller_customer_state_flows(
        lin.stg_order_items, lin.fct_orders, lin.stg_sellers
    )


def zip_centroids(spark, source_dir):
    return geo.zip_centroids(lineage(spark, source_dir).stg_geolocation)


def order_seller_distance(spark, source_dir):
    lin = lineage(spark, source_dir)
    return geo.order_seller_distance(
        lin.stg_order_items,
        lin.stg_orders,
        lin.stg_customers,
        lin.stg_sellers,
        geo.zip_centroids(lin.stg_geolocation),
    )


def delivery_distance_bands(spark, source_dir):
    """Delivery days and late rate of delivered orders per 250 km distance band."""
    return geo.delivery_distance_bands(
        order_seller_distance(spark, source_dir), lineage(spark, source_dir).fct_orders
    )


def freight_ratio_by_category(spark, source_dir):
    lin = lineage(spark, source_dir)
    return reports.freight_ratio_by_category(lin.stg_order_items, lin.dim_products)


def review_response_time(spark, source_dir):
    return reports.review_response_time(lineage(spark, source_dir).stg_order_reviews)


def top_products_by_revenue(spark, source_dir):
    return reports.top_products_by_revenue(lineage(spark, source_dir).fct_product_features)


def basket_size_distribution(spark, source_dir):
    return reports.basket_size_distribution(lineage(spark, source_dir).fct_orders)


def shared_review_ids(spark, source_dir):
    return reports.shared_review_ids(raw_tables(spark, source_dir)["order_reviews"])


def repeat_buyers_by_state(spark, source_dir):
    return reports.repeat_buyers_by_state(lineage(spark, source_dir).fct_orders)


def monthly_gmv_by_state(spark, source_dir):
    return reports.monthly_gmv_by_state(lineage(spark, source_dir).fct_revenue)


def weekly_revenue_trend(spark, source_dir):
    return reports.weekly_revenue_trend(lineage(spark, source_dir).fct_revenue)


def monthly_kpi_summary(spark, source_dir):
    return reports.monthly_kpi_summary(lineage(spark, source_dir).fct_orders)


def top_sellers_by_month(spark, source_dir):
    return reports.top_sellers_by_month(lineage(spark, source_dir).fct_seller_performance)


def category_revenue_share(spark, source_dir):
    return reports.category_revenue_share(lineage(spark, source_dir).fct_category_performance)


def delivery_performance_by_state(spark, source_dir):
    return reports.delivery_performance_by_state(lineage(spark, source_dir).fct_deliveries)


def review_score_by_delivery_status(spark, source_dir):
    lin = lineage(spark, source_dir)
    return reports.review_score_by_delivery_status(lin.stg_order_reviews, lin.fct_orders)


def payment_mix_by_month(spark, source_dir):
    return reports.payment_mix_by_month(lineage(spark, source_dir).fct_payments)


def installment_profile(spark, source_dir):
    return reports.installment_profile(lineage(spark, source_dir).stg_order_payments)


def cohort_retention(spark, source_dir):
    return reports.cohort_retention(lineage(spark, source_dir).fct_orders)


def seller_cohort_retention(spark, source_dir):
    lin = lineage(spark, source_dir)
    return reports.seller_cohort_retention(lin.stg_order_items, lin.stg_orders, lin.stg_sellers)


def review_text_quality(spark, source_dir):
    return reports.review_text_quality(raw_tables(spark, source_dir)["order_reviews"])


def channel_acquisition_cost(spark, source_dir):
    """Monthly acquisition cost per marketing channel."""
    use_utc(spark)
    raw = RawTables(spark, source_dir)
    return marketing.channel_acquisition_cost(raw.purchase_orders, raw.customers, raw.read("marketing_touches"), raw.marketing_spend)


def channel_revenue_attribution(spark, source_dir):
    """Revenue per month and marketing channel, shared among the visits before each purchase."""
    use_utc(spark)
    raw = RawTables(spark, source_dir)
    return attribution.channel_revenue_attribution(
        raw.purchase_orders, raw.order_payments, raw.customers, raw.read("marketing_touches"), raw.marketing_spend
    )


def late_delivery_causes(spark, source_dir):
    tables = raw_tables(spark, source_dir)
    return reports.late_delivery_causes(tables["purchase_orders"], tables["order_items"])


def price_elasticity_by_category(spark, source_dir):
    tables = raw_tables(spark, source_dir)
    return pricing.price_elasticity_by_category(tables["order_items"], tables["purchase_orders"], tables["products"])


def products_bought_together(spark, source_dir):
    tables = raw_tables(spark, source_dir)
    return baskets.products_bought_together(tables["order_items"], tables["purchase_orders"])


def recommend_products(spark, source_dir):
    """Ten products for each person, from what buyers of the same products also bought."""
    tables = raw_tables(spark, source_dir)
    return recommendations.recommend_products(tables["order_items"], tables["purchase_orders"], tables["customers"], tables["products"])


def customer_address_history(spark, source_dir):
    lin = lineage(spark, source_dir)
    return customers.customer_address_history(lin.stg_orders, lin.stg_customers)


def customer_churn_snapshot(spark, source_dir, as_of: dt.datetime = SNAPSHOT_AS_OF):
    """Churn features of each person at the local time ``as_of``."""
    lin = lineage(spark, source_dir)
    return features.customer_churn_snapshot(lin.stg_orders, lin.stg_customers, lin.stg_order_payments, lin.stg_order_reviews, as_of)


def churn_model(spark, source_dir, horizon_days: int = 180):
    """How likely each person is to buy again within ``horizon_days`` of the latest purchase."""
    latest = lineage(spark, source_dir).stg_orders.selectExpr("max(order_purchase_timestamp)").first()[0]
    now = (latest or SNAPSHOT_AS_OF) + dt.timedelta(seconds=1)
    earlier = now - dt.timedelta(days=horizon_days)
    return churn.churn_model(*(customer_churn_snapshot(spark, source_dir, day) for day in (earlier, now)))


# Source checks
def check_unique_keys(spark, source_dir):
    return quality.unique_key_report(raw_tables(spark, source_dir))


def check_not_null(spark, source_dir):
    return quality.not_null_report(raw_tables(spark, source_dir))


def check_relationships(spark, source_dir):
    return quality.relationship_report(raw_tables(spark, source_dir))


def check_accepted_values(spark, source_dir):
    return quality.accepted_values_report(raw_tables(spark, source_dir))


def check_source_freshness(spark, source_dir, as_of: dt.datetime = FRESHNESS_AS_OF):
    orders = raw_tables(spark, source_dir)["purchase_orders"]
    return quality.check_freshness(orders, "order_purchase_timestamp", as_of)


def source_quality_report(spark, source_dir):
    return quality.source_quality_report(raw_tables(spark, source_dir))


# Approximate aggregates
def approx_distinct_customers_by_category_month(spark, source_dir):
    lin = lineage(spark, source_dir)
    return approximate.approx_distinct_customers_by_category_month(
        lin.stg_order_items, lin.fct_orders, lin.dim_products
    )


def approx_delivery_days_quantiles(spark, source_dir):
    return approximate.approx_delivery_days_quantiles(lineage(spark, source_dir).fct_deliveries)


def approx_spend_quartile_bounds(spark, source_dir):
    lin = lineage(spark, source_dir, corrected=True)
    return approximate.approx_spend_quartile_bounds(lin.int_customers_with_orders)


# Delivery models
def late_delivery_classifier(spark, source_dir):
    return prediction.late_delivery_classifier(lineage(spark, source_dir).fct_order_features)


def delivery_days_regressor(spark, source_dir):
    return prediction.delivery_days_regressor(lineage(spark, source_dir).fct_order_features)


# Streams: each reads its raw table folder as a stream and keeps its state in
# a checkpoint; pass the same checkpoint location to resume after a stop.
def _stream_folders(spark, name, output_dir, checkpoint_location):
    base = output_folder(spark, name)
    return output_dir or f"{base}/result", checkpoint_location or f"{base}/checkpoint"


def stream_order_intake_hourly(spark, source_dir, output_dir=None, checkpoint_location=None):
    use_utc(spark)
    out, ckpt = _stream_folders(spark, "order-intake", output_dir, checkpoint_location)
    path = RawTables(spark, source_dir).path("purchase_orders")
    return intake.stream_order_intake_hourly(spark, path, out, ckpt)


def stream_review_scores_daily(spark, source_dir, output_dir=None, checkpoint_location=None):
    use_utc(spark)
    out, ckpt = _stream_folders(spark, "review-scores", output_dir, checkpoint_location)
    path = RawTables(spark, source_dir).path("order_reviews")
    return intake.stream_review_scores_daily(spark, path, out, ckpt)


def stream_payment_revenue_daily(spark, source_dir, output_dir=None, checkpoint_location=None):
    use_utc(spark)
    out, ckpt = _stream_folders(spark, "payment-revenue", output_dir, checkpoint_location)
    raw = RawTables(spark, source_dir)
    return intake.stream_payment_revenue_daily(
        spark, raw.path("order_payments"), raw.path("purchase_orders"), out, ckpt
    )


def stream_payment_reconciliation(spark, source_dir, output_dir=None, checkpoint_location=None):
    """State of every order's payments, from orders, items and payments that arrive as streams."""
    raw = RawTables(spark, source_dir)
    out, ckpt = _stream_folders(spark, "payment-reconciliation", output_dir, checkpoint_location)
    return reconciliation.stream_payment_reconciliation(
        spark, raw.path("purchase_orders"), raw.path("order_items"), raw.path("order_payments"), out, ckpt
    )


# Loading and maintenance
def load_marketing_spend(spark, source_dir, target_dir=None):
    """Write the marketing-spend seed of ``source_dir`` as a named table."""
    use_utc(spark)
    target = target_dir or output_folder(spark, "seed")
    return ingest.load_marketing_spend(RawTables(spark, source_dir).marketing_spend, target)


def build_all_marts(spark, source_dir, target_dir=None):
    """Rebuild all fifteen marts from the raw tables of ``source_dir``."""
    target = target_dir or output_folder(spark, "marts")
    return build.build_all_marts(RawTables(spark, source_dir), target)


def check_mart_grains(spark, source_dir, marts_dir=None):
    """Test the stored marts at ``marts_dir`` for repeated rows; without one, build them first."""
    if marts_dir is None:
        build.build_all_marts(RawTables(spark, source_dir), output_folder(spark, "marts"))
        # The catalog knows the buckets of the new tables.
        return grains.check_mart_grains(spark, lambda name: spark.table(f"{build.DATABASE}.{name}"))
    return grains.check_mart_grains(spark, lambda name: read_table(spark, f"{marts_dir}/{name}"))


def refresh_revenue_by_month(spark, source_dir, target_dir=None):
    """Bring the stored revenue table at ``target_dir`` up to date, rewriting changed months only."""
    target = target_dir or output_folder(spark, "revenue")
    return refresh.refresh_revenue_by_month(fct_revenue(spark, source_dir), target)


def deduplicate_raw_extracts(spark, source_dir, target_dir=None):
    target = target_dir or output_folder(spark, "deduplicated")
    return maintenance.deduplicate_raw_extracts(raw_tables(spark, source_dir), target)


def standardize_city_names(spark, source_dir, target_dir=None):
    """Write customers, sellers and coordinates with one spelling per city; returns the spellings."""
    target = target_dir or output_folder(spark, "cities")
    return cities.standardize_city_names(raw_tables(spark, source_dir), target)


def anonymize_inactive_customers(spark, source_dir, target_dir=None):
    """Write customers, reviews and visits without what identifies persons who stopped buying."""
    target = target_dir or output_folder(spark, "anonymized")
    use_utc(spark)
    raw = RawTables(spark, source_dir)
    return privacy.anonymize_inactive_customers(
        raw.purchase_orders, raw.customers, raw.order_reviews, raw.read("marketing_touches"), target
    )


def quarantine_invalid_orders(spark, source_dir, target_dir=None):
    """Split raw orders into clean and quarantined tables; returns the quarantined rows."""
    target = target_dir or output_folder(spark, "quarantine")
    tables = raw_tables(spark, source_dir)
    return maintenance.quarantine_invalid_orders(
        tables["purchase_orders"], tables["customers"], f"{target}/clean", f"{target}/quarantined"
    )


def latest_order_states(spark, source_dir):
    """One row per order: the raw row showing its latest state."""
    return maintenance.latest_order_state(raw_tables(spark, source_dir)["purchase_orders"])
