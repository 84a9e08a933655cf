"""Stream aggregates resume after a stop and end equal to the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketlens.operators.reference_sql import compose
from marketlens.streaming import intake
from support import compare_rows, data_dir, duckdb_rows


def _write_parts(source: str, folder: str, parts: int, which) -> int:
    """Write the chosen slices of a table as separate Parquet files; returns their rows."""
    table = pq.read_table(source)
    step = (table.num_rows + parts - 1) // parts
    rows = 0
    for i in which:
        piece = table.slice(i * step, step)
        pq.write_table(piece, os.path.join(folder, f"part-{i:03d}.parquet"))
        rows += piece.num_rows
    return rows


def test_order_intake_resumes_without_loss_or_double_count(spark, scratch_dir):
    source = os.path.join(data_dir("sf0.001"), "purchase_orders.parquet")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    # Half the files arrive, the job runs and stops; then the rest arrive,
    # including rows for hours that were already reported.
    first_rows = _write_parts(source, incoming, 4, [0, 1])
    stream = intake.read_table_stream(spark, incoming, intake.ORDERS_SCHEMA, max_files_per_trigger=1)
    first = intake.run_to_completion(intake.order_intake_hourly(stream), out, ckpt)
    assert sum(r.orders for r in first.collect()) == first_rows

    _write_parts(source, incoming, 4, [2, 3])
    stream = intake.read_table_stream(spark, incoming, intake.ORDERS_SCHEMA, max_files_per_trigger=1)
    final = intake.run_to_completion(intake.order_intake_hourly(stream), out, ckpt)

    cols, ref = duckdb_rows(data_dir("sf0.001"), compose("stream_order_intake_hourly"))
    assert compare_rows(final.columns, final.collect(), cols, ref) == []


def test_payment_revenue_stream_equals_batch(spark, scratch_dir):
    folder = data_dir("sf0.001")
    orders = os.path.join(folder, "purchase_orders.parquet")
    incoming = os.path.join(scratch_dir, "payments")
    os.makedirs(incoming)
    _write_parts(os.path.join(folder, "order_payments.parquet"), incoming, 3, range(3))
    result = intake.stream_payment_revenue_daily(
        spark, incoming, orders, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    )
    cols, ref = duckdb_rows(folder, compose("stream_payment_revenue_daily"))
    assert compare_rows(result.columns, result.collect(), cols, ref) == []


def test_payments_that_precede_their_orders_are_counted_later(spark, scratch_dir):
    folder = data_dir("sf0.001")
    payments, orders = os.path.join(scratch_dir, "payments"), os.path.join(scratch_dir, "orders")
    os.makedirs(payments)
    os.makedirs(orders)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    counts = []
    # The first run sees the first half of the payments and the last half of the orders.
    for paid, ordered in (([0, 1], [2, 3]), ([2, 3], [0, 1]), ([], [])):
        _write_parts(os.path.join(folder, "order_payments.parquet"), payments, 4, paid)
        _write_parts(os.path.join(folder, "purchase_orders.parquet"), orders, 4, ordered)
        result = intake.stream_payment_revenue_daily(spark, payments, orders, out, ckpt)
        counts.append(sum(r.payments for r in result.collect()))
    assert counts[0] < counts[1] == counts[2]
    cols, ref = duckdb_rows(folder, compose("stream_payment_revenue_daily"))
    assert compare_rows(result.columns, result.collect(), cols, ref) == []


def test_a_run_reads_new_payments_only_and_a_stop_loses_none(spark, scratch_dir, monkeypatch):
    folder = data_dir("sf0.001")
    payments, orders = os.path.join(scratch_dir, "payments"), os.path.join(scratch_dir, "orders")
    os.makedirs(payments)
    os.makedirs(orders)
    where = (payments, orders, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"))
    _write_parts(os.path.join(folder, "purchase_orders.parquet"), orders, 2, [0])
    _write_parts(os.path.join(folder, "order_payments.parquet"), payments, 4, [0, 1])
    intake.stream_payment_revenue_daily(spark, *where)
    # Files that were read once are emptied: a later run that needed them would miss their rows.
    for old in (os.path.join(payments, "part-000.parquet"), os.path.join(payments, "part-001.parquet"), os.path.join(orders, "part-000.parquet")):
        pq.write_table(pq.read_table(old).slice(0, 0), old)
    _write_parts(os.path.join(folder, "purchase_orders.parquet"), orders, 2, [1])
    _write_parts(os.path.join(folder, "order_payments.parquet"), payments, 4, [2, 3])

    add = intake._add_to_totals

    def stop_after_adding(*args):
        add(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(intake, "_add_to_totals", stop_after_adding)
        with pytest.raises(StreamingQueryException):
            intake.stream_payment_revenue_daily(spark, *where)
    result = intake.stream_payment_revenue_daily(spark, *where)
    cols, ref = duckdb_rows(folder, compose("stream_payment_revenue_daily"))
    assert compare_rows(result.columns, result.collect(), cols, ref) == []
