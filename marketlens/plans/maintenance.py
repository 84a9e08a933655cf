"""Table maintenance: removing exact copies, quarantining bad orders, upserting extracts."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.quality import ORDER_STATUSES
from marketlens.sources.publish import replace_table

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def deduplicate_raw_extracts(tables: Mapping[str, DataFrame], target_dir: str) -> DataFrame:
    """Drop exact repeated rows from each table and write it under ``target_dir``.

    Rows are copies when every column is equal, NULLs counting as equal.
    ``distinct`` aggregates map-side first, so a row repeated very many times
    is collapsed before the shuffle. Returns ``(table_name, rows_in, rows_out)``.
    """
    spark = next(iter(tables.values())).sparkSession
    report = []
    for name, df in tables.items():
        written = replace_table(df.distinct(), os.path.join(target_dir, name))
        report.append((name, df.count(), written.count()))
    return spark.createDataFrame(report, "table_name string, rows_in bigint, rows_out bigint")


def flag_invalid_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw orders with ``failed_checks``: the names of the order checks each row breaks.

    Checks: ``duplicate_order_id`` (the id is on more than one row; every such
    row fails), ``null_customer_id``, ``unknown_customer_id`` (absent from
    customers), ``null_order_status`` and ``invalid_order_status`` (not one of
    the eight statuses, case-sensitive). Names are sorted; an empty array
    means the row is clean.
    """
    repeated = (
        orders.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select("order_id", F.lit(True).alias("_repeated"))
    )
    known = customers.select(
        F.col("customer_id").alias("_account"), F.lit(True).alias("_known")
    ).dropDuplicates(["_account"])
    flagged = orders.join(repeated, "order_id", "left").join(
        known, F.col("customer_id") == F.col("_account"), "left"
    )
    status, customer = F.col("order_status"), F.col("customer_id")
    checks = [
        ("duplicate_order_id", F.col("_repeated").isNotNull()),
        ("invalid_order_status", status.isNotNull() & ~status.isin(*ORDER_STATUSES)),
        ("null_customer_id", customer.isNull()),
        ("null_order_status", status.isNull()),
        ("unknown_customer_id", customer.isNotNull() & F.col("_known").isNull()),
    ]
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return flagged.select(
        *ORDER_COLUMNS, F.array_sort(F.array_compact(names)).alias("failed_checks")
    )


def quarantine_invalid_orders(
    orders: DataFrame, customers: DataFrame, clean_dir: str, quarantine_dir: str
) -> DataFrame:
    """Split raw orders into a clean table and a quarantine table with reasons.

    Every input row lands in exactly one of the two. Returns the quarantined
    rows (raw columns plus ``failed_checks``) read back from their table.
    """
    flagged = flag_invalid_orders(orders, customers)
    failing = F.size("failed_checks") > 0
    replace_table(flagged.where(~failing).select(*ORDER_COLUMNS), clean_dir)
    return replace_table(flagged.where(failing), quarantine_dir)


# Order statuses by how far along the order lifecycle they are.
STATUS_PROGRESS = {
    "created": 1,
    "approved": 2,
    "invoiced": 3,
    "processing": 4,
    "shipped": 5,
    "delivered": 6,
    "unavailable": 6,
    "canceled": 6,
}


def latest_order_state(orders: DataFrame, extract_rank: str | None = None) -> DataFrame:
    """One row per ``order_id``: the row showing the order's latest state.

    Rows are compared by extract rank (a later extract wins, when given),
    then by the latest lifecycle time the row records, then by how far its
    status is along the lifecycle, then by its values so the pick is
    deterministic. The choice is a grouped ``max_by``, which aggregates
    map-side, so an order re-exported many times is never gathered whole.
    """
    progress = F.coalesce(
        F.element_at(
            F.create_map(*[x for k, v in STATUS_PROGRESS.items() for x in (F.lit(k), F.lit(v))]),
            F.col("order_status"),
        ),
        F.lit(0),
    )
    # The estimated delivery date is a forecast, not something that happened.
    events = [c for c in ORDER_COLUMNS[3:] if c != "order_estimated_delivery_date"]
    latest_time = F.greatest(*[F.col(c) for c in events])
    rank = F.col(extract_rank) if extract_rank else F.lit(0)
    order_key = F.struct(
        rank.alias("r"),
        latest_time.alias("t"),
        progress.alias("p"),
        F.struct(*[F.col(c) for c in ORDER_COLUMNS[1:]]).alias("v"),
    )
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS[1:]])
    return (
        orders.groupBy("order_id")
        .agg(F.max_by(row, order_key).alias("_row"))
        .select("order_id", *[F.col(f"_row.{c}").alias(c) for c in ORDER_COLUMNS[1:]])
    )


def merge_order_extracts(current: DataFrame, newer: DataFrame) -> DataFrame:
    """Upsert a newer orders extract into the order table.

    Orders only in ``current`` keep their row; orders in ``newer`` take the
    newer extract's latest row. The result has one row per ``order_id``.
    """
    both = current.select(*ORDER_COLUMNS, F.lit(0).alias("_extract")).unionByName(
        newer.select(*ORDER_COLUMNS, F.lit(1).alias("_extract"))
    )
    return latest_order_state(both, "_extract")
