"""Finance marts: revenue per order and payments with order context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import month_start, quarter_start, week_start_sunday


def not_canceled(status: str = "order_status") -> Column:
    """Status present and not exactly 'canceled' (unknown statuses stay)."""
    return F.col(status).isNotNull() & (F.col(status) != F.lit("canceled"))


def order_date_columns(*names: str) -> list:
    """Calendar buckets of the local purchase time, by name, in the order given."""
    day = F.to_date("order_purchase_timestamp")
    exprs = {
        "order_date": day,
        "order_week": week_start_sunday(day),
        "order_month": month_start(day),
        "order_quarter": quarter_start(day),
        "order_year": F.year(day).cast("long"),
    }
    return [exprs[n].alias(n) for n in names]


def fct_revenue(fct_orders: DataFrame) -> DataFrame:
    """Gross merchandise value of each non-canceled order, with calendar buckets.

    No aggregation: one row per kept order row. ``gmv`` is the order's payment
    total; weeks start on Sunday.
    """
    return fct_orders.where(not_canceled()).select(
        *order_date_columns(
            "order_date", "order_week", "order_month", "order_quarter", "order_year"
        ),
        "customer_state",
        "customer_city",
        "order_id",
        "customer_id",
        "order_status",
        "item_count",
        "seller_count",
        F.col("total_payment_value").alias("gmv"),
        "total_items_price",
        "total_shipping_value",
        "total_order_value",
        "is_delivered",
        "is_late_delivery",
        "has_review",
    )


def fct_payments(stg_payments: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Each payment with its order's date, person and state.

    Canceled orders are kept; payments of unknown orders are dropped.
    """
    orders = fct_orders.select(
        "order_id",
        "customer_id",
        "customer_state",
        "order_purchase_timestamp",
        "is_delivered",
    )
    return stg_payments.join(orders, "order_id", "inner").select(
        *order_date_columns("order_date", "order_month", "order_year"),
        "order_id",
        "customer_id",
        "customer_state",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        (F.col("payment_installments") > 1).alias("is_installment"),
        "is_delivered",
    )
