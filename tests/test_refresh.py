"""A monthly refresh rewrites changed months only, survives a stop, and ends in the new rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from marketlens import jobs
from marketlens.plans import refresh
from marketlens.sources.versions import current_folders, read_table
from tests.support import data_dir

COLUMNS = "order_month date, order_id string, note string"


def rows(**months):
    """Rows made up for the test: one per order id, with a note that may be missing."""
    return [(None if m == "none" else dt.date(2022, int(m[1:]), 1), *order) for m, orders in months.items() for order in orders]


def content(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_only_changed_months_are_rewritten(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "revenue")
    old = spark.createDataFrame(rows(m1=[("a", None), ("a", None)], m2=[("b", "x")], m3=[("c", "y")], none=[("d", None)]), COLUMNS)
    assert refresh.refresh_by_month(old, path) == ["2022-01", "2022-02", "2022-03", "none"]
    before = set(current_folders(spark, path))
    assert refresh.refresh_by_month(old.repartition(3), path) == []
    # One copy less, a value in another column, an emptied month and a new one.
    swapped = [(dt.date(2022, 2, 1), "b", "x"), (dt.date(2022, 4, 1), None, "e")]
    new = spark.createDataFrame(rows(m1=[("a", None)], none=[("d", None)]) + swapped, COLUMNS)

    def stop(*_args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_by_month(new, path)
    assert content(read_table(spark, path)) == content(old)
    assert refresh.refresh_by_month(new, path) == ["2022-01", "2022-03", "2022-04"]
    assert content(read_table(spark, path)) == content(new)
    kept = before & set(current_folders(spark, path))
    assert sorted(name.split("=")[1] for name in kept) == ["2022-02", "none"]
    assert refresh.refresh_by_month(new.limit(0), path) == ["2022-01", "2022-02", "2022-04", "none"]
    assert read_table(spark, path, new.schema).count() == 0


def test_a_null_that_moves_to_another_column_is_a_change(spark, scratch_dir):
    path = os.path.join(scratch_dir, "revenue")
    month = dt.date(2022, 1, 1)
    refresh.refresh_by_month(spark.createDataFrame([(month, "x", None)], COLUMNS), path)
    assert refresh.refresh_by_month(spark.createDataFrame([(month, None, "x")], COLUMNS), path) == ["2022-01"]


def test_revenue_refresh_reports_every_month(spark, scratch_dir):
    folder, path = data_dir("sf0.001"), os.path.join(scratch_dir, "revenue")
    revenue = jobs.fct_revenue(spark, folder)
    refresh.refresh_by_month(revenue.where("order_month < '2023-01-01'"), path)
    report = {r.order_month: r for r in jobs.refresh_revenue_by_month(spark, folder, path).collect()}
    assert sum(r.orders for r in report.values()) == revenue.count()
    assert {m for m, r in report.items() if r.rewritten} == {m for m in report if m >= dt.date(2023, 1, 1)}
    assert content(read_table(spark, path)) == content(revenue)
