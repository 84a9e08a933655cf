"""Approximate results stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketlens import jobs
from support import data_dir


def test_distinct_customer_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {
        (r.product_category_name_english, r.order_month): (r.item_count, r.customer_count)
        for r in jobs.fct_category_performance(spark, folder).collect()
    }
    approx = jobs.approx_distinct_customers_by_category_month(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        items, customers = exact[(r.product_category_name_english, r.order_month)]
        assert r.item_count == items
        assert abs(r.customers_estimate - customers) <= 0.05 * customers


def _rank_ok(values, value, q, n) -> bool:
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(rank - target) <= 0.01 * n + 1e-9 for rank in ranks)


def test_delivery_day_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    deliveries = jobs.fct_deliveries(spark, folder).where(
        F.col("is_delivered") & F.col("actual_delivery_days").isNotNull()
    )
    by_state: dict = {}
    for r in deliveries.select("customer_state", "actual_delivery_days").collect():
        by_state.setdefault(r.customer_state, []).append(r.actual_delivery_days)
    for r in jobs.approx_delivery_days_quantiles(spark, folder).collect():
        values = sorted(by_state[r.customer_state])
        assert r.deliveries == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q, len(values))


def test_spend_quartile_bounds_within_rank_error(spark):
    folder = data_dir("sf0.01")
    spend = sorted(
        r.total_spend
        for r in jobs.int_customers_with_orders_corrected(spark, folder).collect()
        if r.total_spend is not None
    )
    row = jobs.approx_spend_quartile_bounds(spark, folder).collect()[0]
    assert row.persons == len(spend)
    for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        assert _rank_ok(spend, v, q, len(spend))
