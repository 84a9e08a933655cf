"""Customer acquisition cost and payback per first-order month, overall and per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import exact_mean, local_time, month_start, round_ratio
from marketlens.functions.calendar import LOCAL_ZONE

MONEY_TYPE = "decimal(18,2)"


def monthly_spend(marketing_spend: DataFrame) -> DataFrame:
    """Spend summed over channels per month; ``'yyyy-MM'`` parsed to its first day."""
    return marketing_spend.groupBy(
        F.to_date("month", "yyyy-MM").alias("order_month")
    ).agg(F.sum("spend_brl").cast("long").alias("total_spend_brl"))


def fct_cac_payback(
    customer_orders: DataFrame,
    fct_orders: DataFrame,
    marketing_spend: DataFrame,
    corrected: bool = False,
) -> DataFrame:
    """Monthly acquisition cost (CAC) and payback from spend and first orders.

    Uncorrected, every order a person placed on the date of their first order
    counts as a new customer, once per RFM row of the person.
    Corrected, each person counts once, by their earliest order (ties to the
    smallest ``order_id``). ``cac_payback_months`` divides the unrounded CAC
    by the rounded mean first-order value; it is measured in first orders,
    not months. Months without spend get NULLs; spend without a cohort is
    dropped. Spend is a small per-month seed and is broadcast by size.
    """
    if corrected:
        first = (
            fct_orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                F.min_by(
                    F.struct("order_purchase_timestamp", "total_payment_value"),
                    F.struct("order_purchase_timestamp", "order_id", "total_payment_value"),
                ).alias("first")
            )
            .select(
                month_start(F.col("first.order_purchase_timestamp")).alias("order_month"),
                F.col("first.total_payment_value").alias("total_payment_value"),
            )
        )
    else:
        cohort = customer_orders.select(
            "customer_id", F.to_date("first_order_date").alias("first_day")
        )
        orders = fct_orders.select(
            "customer_id",
            F.to_date("order_purchase_timestamp").alias("purchase_day"),
            "total_payment_value",
        )
        first = cohort.join(
            orders,
            (cohort["customer_id"] == orders["customer_id"])
            & (F.col("first_day") == F.col("purchase_day")),
        ).select(month_start(F.col("first_day")).alias("order_month"), "total_payment_value")

    cohorts = first.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("new_customer_count"),
        exact_mean(F.col("total_payment_value"), 2, scale=2, as_type=MONEY_TYPE).alias(
            "avg_first_order_value"
        ),
    )
    joined = cohorts.join(monthly_spend(marketing_spend), "order_month", "left")
    spend, count = F.col("total_spend_brl"), F.col("new_customer_count")
    return joined.select(
        "order_month",
        "new_customer_count",
        "avg_first_order_value",
        "total_spend_brl",
        round_ratio(spend, count, 2, as_type=MONEY_TYPE).alias("cac_brl"),
        round_ratio(
            spend, count * F.col("avg_first_order_value"), 2, den_scale=2
        ).alias("cac_payback_months"),
    )


def first_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``person, purchased_at``: the earliest purchase of each person, as a UTC instant.

    Orders of unknown accounts are left out.
    """
    accounts = customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    bought = orders.select("customer_id", F.col("order_purchase_timestamp").alias("purchased_at")).join(accounts, "customer_id")
    return bought.where(F.col("person").isNotNull()).groupBy("person").agg(F.min("purchased_at").alias("purchased_at"))


def latest_touch(buyers: DataFrame, touches: DataFrame) -> DataFrame:
    """``buyers`` (``person, purchased_at``) with the ``channel`` of the latest visit up to the purchase.

    Of visits at the same time the one with the greatest id counts; visits without a person,
    channel or time don't. The visits of a person are reduced to one before the buyers take their
    result, so one with very many visits makes no large group, and Spark can split that join.
    """
    usable = touches.dropna(subset=["customer_unique_id", "channel", "touched_at"]).select(
        F.col("customer_unique_id").alias("person"), "channel", "touched_at", "touch_id"
    )
    before = usable.join(buyers, "person").where(F.col("touched_at") <= F.col("purchased_at"))
    latest = before.groupBy("person").agg(F.max_by("channel", F.struct("touched_at", "touch_id")).alias("channel"))
    return buyers.join(latest, "person", "left")


def channel_acquisition_cost(
    orders: DataFrame, customers: DataFrame, touches: DataFrame, marketing_spend: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Monthly cost of a new customer per marketing channel.

    A person is new with their first purchase and belongs to the channel of the last
    visit before it; persons without any form a group of their own, with a null channel.
    Takes raw tables, as visits and purchases are compared as instants.
    """
    new = latest_touch(first_orders(orders, customers), touches)
    month = month_start(local_time(F.col("purchased_at"), zone))
    counts = new.groupBy(month.alias("order_month"), "channel").agg(F.count(F.lit(1)).alias("new_customer_count"))
    spend = marketing_spend.groupBy(F.to_date("month", "yyyy-MM").alias("order_month"), "channel").agg(
        F.sum("spend_brl").cast("long").alias("spend_brl")
    )
    return counts.join(spend, ["order_month", "channel"], "left").select(
        "order_month",
        "channel",
        "new_customer_count",
        "spend_brl",
        round_ratio(F.col("spend_brl"), F.col("new_customer_count"), 2, as_type=MONEY_TYPE).alias("cac_brl"),
    )
