"""Payments that arrive before or after their order, in several runs; deliveries are slices of the given tables."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq

from marketlens.operators.reference_sql import compose
from marketlens.streaming.reconciliation import stream_payment_reconciliation
from support import compare_rows, data_dir, duckdb_rows

TABLES = ("purchase_orders", "order_items", "order_payments")


def test_arrival_order_and_cut_into_runs_do_not_matter(spark, scratch_dir):
    folder, rng = data_dir("sf0.001"), random.Random(2)
    places = [os.path.join(scratch_dir, name) for name in TABLES]
    parts = []
    for name, place in zip(TABLES, places):
        os.makedirs(place)
        table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        step = -(-table.num_rows // 3)
        parts += [(table.slice(i * step, step), os.path.join(place, f"part-{i}.parquet")) for i in range(3)]
    rng.shuffle(parts)
    stores = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "progress")
    for run in (parts[:2], parts[2:5], parts[5:], []):
        for rows, path in run:
            pq.write_table(rows, path)
        # Merging after every second folder makes old and merged changes meet.
        found = stream_payment_reconciliation(spark, *places, *stores, most_folders=2)
    columns, expected = duckdb_rows(folder, compose("stream_payment_reconciliation"))
    assert compare_rows(found.columns, found.collect(), columns, expected) == []


def test_a_batch_stored_twice_counts_once(spark, scratch_dir):
    from marketlens.sources.versions import read_table
    from marketlens.streaming.reconciliation import _store_changes, latest_sums

    schema = "order_id string, known_order boolean, order_value decimal(18,2), paid_value decimal(18,2)"
    first = spark.createDataFrame([("a", True, None, None), ("b", False, None, None)], schema)
    second = spark.createDataFrame([("b", True, None, None)], schema)
    for batch, number in ((first, 0), (second, 1), (second, 1)):
        _store_changes(batch, number, scratch_dir, 2)
    assert sorted(map(tuple, latest_sums(read_table(spark, scratch_dir)).collect())) == [("a", True, None, None, 0), ("b", True, None, None, 1)]
