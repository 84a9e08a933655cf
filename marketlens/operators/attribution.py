"""Which marketing visits an order's revenue is owed to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import local_time, month_start, round_money
from marketlens.functions.calendar import LOCAL_ZONE
from marketlens.operators.finance import not_canceled

_DAY = 24 * 60 * 60 * 1_000_000  # microseconds


def personal_orders(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_id, person, purchased_at, gmv``: each order that isn't canceled, once per person.

    Repeated rows of an order count as one, bought at the earliest of their times.
    """
    accounts = customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    bought = (
        orders.where(not_canceled())
        .groupBy("order_id", "customer_id")
        .agg(F.min("order_purchase_timestamp").alias("purchased_at"))
        .join(accounts, "customer_id")
        .groupBy("order_id", "person")
        .agg(F.min("purchased_at").alias("purchased_at"))
    )
    paid = payments.groupBy("order_id").agg(F.sum(round_money(F.col("payment_value"))).alias("gmv"))
    return bought.join(paid, "order_id", "left").withColumn("gmv", F.coalesce("gmv", F.lit(0)).cast("decimal(18,2)"))


def visits_before(purchases: DataFrame, touches: DataFrame, days: int = 30) -> DataFrame:
    """``order_id, person, channel, visits``: visits in the ``days`` x 24 hours up to each purchase.

    Visits that are equal in channel and time count once.

    Time is cut into periods as long as the look-back, so the visits that count are those
    of the purchase's own period up to it, and those of the period before from
    the look-back's start on. Each is a running count over the sorted visits of
    one person, channel and period. No purchase is ever paired with single visits, so the
    work grows with the rows even for a person who has very many of both.
    """
    span = days * _DAY

    def period(at: Column) -> Column:
        return F.floor(at / F.lit(span))

    at = F.unix_micros("touched_at")
    visits = (
        touches.dropna(subset=["customer_unique_id", "channel", "touched_at"])
        .select(F.col("customer_unique_id").alias("person"), "channel", at.alias("at"))
        .distinct()
        .withColumn("period", period(F.col("at")))
    )
    sides = F.explode(F.array(F.lit(1), F.lit(-1))).alias("side")  # 1 counts from the period's start, -1 from its end
    marks = visits.select("person", "channel", "period", sides, "at").select(
        "person", "channel", "period", "side", (F.col("at") * F.col("side")).alias("place"), F.lit(1).alias("visit"), F.lit(None).cast("string").alias("order_id")
    )
    bought = F.unix_micros("purchased_at")
    ends = F.explode(
        F.array(
            F.struct(period(bought).alias("period"), F.lit(1).alias("side"), bought.alias("place")),
            F.struct((period(bought) - 1).alias("period"), F.lit(-1).alias("side"), (F.lit(span) - bought).alias("place")),
        )
    )
    asked = purchases.select("order_id", "person", ends.alias("end")).select("order_id", "person", "end.*")
    channels = visits.select("person", "period", "channel").distinct()
    probes = asked.join(channels, ["person", "period"]).select(
        "person", "channel", "period", "side", "place", F.lit(0).alias("visit"), "order_id"
    )
    # At equal times the visit comes first, as both ends of the look-back belong to it.
    so_far = (
        Window.partitionBy("person", "channel", "period", "side")
        .orderBy("place", F.desc("visit"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = marks.unionByName(probes).withColumn("visits", F.sum("visit").over(so_far))
    found = counted.where(F.col("visit") == 0).groupBy("order_id", "person", "channel").agg(F.sum("visits").alias("visits"))
    return found.where(F.col("visits") > 0)


def channel_revenue_attribution(
    orders: DataFrame, payments: DataFrame, customers: DataFrame, touches: DataFrame, marketing_spend: DataFrame, days: int = 30, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Revenue per purchase month and marketing channel, and what each spent unit brought.

    The visits of the ``days`` before a purchase share its revenue equally. An order without
    any goes to a null channel, so a month's rows add up to its revenue.
    Takes raw tables, as visits and purchases are compared as instants.
    """
    purchases = personal_orders(orders, customers, payments)
    visits = visits_before(purchases, touches, days)
    of_order = visits.groupBy("order_id", "person").agg(F.sum("visits").alias("all_visits"))
    shares = visits.join(of_order, ["order_id", "person"])
    share = F.col("gmv").cast("double") * F.coalesce(F.col("visits") / F.col("all_visits"), F.lit(1.0))
    owed = purchases.join(shares, ["order_id", "person"], "left").groupBy(
        month_start(local_time(F.col("purchased_at"), zone)).alias("order_month"), "channel"
    )
    revenue = owed.agg(F.count(F.lit(1)).alias("orders"), F.sum(share).alias("attributed_gmv"))
    spend = marketing_spend.groupBy(F.to_date("month", "yyyy-MM").alias("order_month"), "channel").agg(
        F.sum("spend_brl").cast("long").alias("spend_brl")
    )
    return revenue.join(spend, ["order_month", "channel"], "left").select(
        "order_month",
        "channel",
        "orders",
        "attributed_gmv",
        "spend_brl",
        F.when(F.col("spend_brl") != 0, F.col("attributed_gmv") / F.col("spend_brl")).alias("return_on_spend"),
    )
