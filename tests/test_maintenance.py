"""Deduplication, quarantine and extract merging against brute-force answers."""

from __future__ import annotations

import os

import pandas as pd

from fixtures import customer, hexid, order, write_tables
from marketlens import jobs
from marketlens.plans.maintenance import merge_order_extracts, STATUS_PROGRESS
from marketlens.sources.versions import read_table
from support import data_dir


def test_deduplicate_counts_and_writes_distinct_rows(spark, scratch_dir):
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        folder = data_dir("sf0.001")
    report = {r.table_name: (r.rows_in, r.rows_out) for r in jobs.deduplicate_raw_extracts(spark, folder, scratch_dir).collect()}
    for name, (rows_in, rows_out) in report.items():
        table = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
        assert rows_in == len(table)
        assert rows_out == len(table.astype(str).drop_duplicates())
        assert read_table(spark, os.path.join(scratch_dir, name)).count() == rows_out
    assert report["customers"][0] == report["customers"][1]


def test_quarantine_splits_every_row_once(spark, scratch_dir):
    rows = [
        order(hexid(1, "a"), hexid(1, "c")),
        order(hexid(1, "a"), hexid(1, "c"), status="shipped"),
        order(hexid(2, "a"), None, status="lost"),
        order(hexid(3, "a"), hexid(9, "c"), status=None),
        order(hexid(4, "a"), hexid(1, "c")),
    ]
    raw = os.path.join(scratch_dir, "raw")
    os.makedirs(raw)
    write_tables(spark, raw, purchase_orders=rows, customers=[customer(hexid(1, "c"), hexid(1, "p"))])
    target = os.path.join(scratch_dir, "out")
    quarantined = {(r.order_id, r.order_status): r.failed_checks
                   for r in jobs.quarantine_invalid_orders(spark, raw, target).collect()}
    assert quarantined == {
        (hexid(1, "a"), "delivered"): ["duplicate_order_id"],
        (hexid(1, "a"), "shipped"): ["duplicate_order_id"],
        (hexid(2, "a"), "lost"): ["invalid_order_status", "null_customer_id"],
        (hexid(3, "a"), None): ["null_order_status", "unknown_customer_id"],
    }
    clean = read_table(spark, os.path.join(target, "clean"))
    assert [r.order_id for r in clean.collect()] == [hexid(4, "a")]


def test_merge_keeps_latest_state_per_order(spark):
    older = spark.createDataFrame(
        [
            order(hexid(1, "a"), hexid(1, "c"), status="shipped", carrier="2022-05-12 10:00"),
            order(hexid(2, "a"), hexid(2, "c"), status="delivered", delivered="2022-05-15 10:00"),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp",
    )
    newer = spark.createDataFrame(
        [
            order(hexid(1, "a"), hexid(1, "c"), status="shipped", carrier="2022-05-12 10:00"),
            order(hexid(1, "a"), hexid(1, "c"), status="delivered", carrier="2022-05-12 10:00",
                  delivered="2022-05-16 10:00"),
            order(hexid(3, "a"), hexid(3, "c"), status="created"),
        ],
        older.schema,
    )
    merged = {r.order_id: r.order_status for r in merge_order_extracts(older, newer).collect()}
    assert merged == {hexid(1, "a"): "delivered", hexid(2, "a"): "delivered", hexid(3, "a"): "created"}


def test_merge_matches_brute_force_on_raw_orders(spark):
    folder = data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")
    orders = spark.read.parquet(os.path.join(folder, "purchase_orders.parquet"))
    half = orders.where("order_purchase_timestamp < '2022-06-01'")
    merged = merge_order_extracts(half, orders).toPandas()
    assert merged.order_id.is_unique
    # Brute force: every order of the newer extract takes its most advanced row.
    # The estimated delivery date is a forecast, so it says nothing about progress.
    raw = orders.toPandas()
    times = [c for c in raw.columns if c not in ("order_id", "customer_id", "order_status", "order_estimated_delivery_date")]
    raw["latest"] = raw[times].max(axis=1)
    raw["progress"] = raw.order_status.map(STATUS_PROGRESS).fillna(0)
    best = raw.sort_values(["latest", "progress"]).groupby("order_id").tail(1)
    expected = dict(zip(best.order_id, best.order_status.fillna("<null>")))
    got = dict(zip(merged.order_id, merged.order_status.fillna("<null>")))
    assert got == expected
