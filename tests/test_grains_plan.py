"""A search for repeated keys reads stored marts where they lie."""

from __future__ import annotations

from marketlens.operators.grains import MART_GRAINS, grain_counts
from marketlens.plans import build
from marketlens.sources import RawTables
from tests.support import data_dir


def test_marts_in_buckets_are_tested_without_a_shuffle(spark, scratch_dir):
    build.build_all_marts(RawTables(spark, data_dir("sf0.001")), scratch_dir, database="grain_plan_check")
    for name in ("fct_orders", "fct_customer_features", "fct_order_features"):
        counts = grain_counts(spark.table(f"grain_plan_check.{name}"), MART_GRAINS[name])
        assert "hashpartitioning" not in counts._jdf.queryExecution().executedPlan().toString(), name
