"""Business reports over the marts: segments, flows, trends, mixes and cohorts.

Each report is one or two aggregations over a mart. Ratios and means are
rounded half away from zero on the exact value (see ``marketlens.functions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import (
    days_between,
    exact_mean,
    local_time,
    money,
    month_start,
    months_between_calendar,
    round_ratio,
)
from marketlens.functions.calendar import LOCAL_ZONE
from marketlens.operators.finance import not_canceled
from marketlens.operators.ranking import top_k_with_ties

MONEY_TYPE = "decimal(18,2)"


def rfm_segment_summary(scored_customers: DataFrame) -> DataFrame:
    """Size, spend and order frequency of each RFM segment.

    Takes one row per person with ``customer_segment``, ``total_spend`` and
    ``order_count``; rows without a person are left out.
    """
    persons = scored_customers.where(F.col("customer_id").isNotNull())
    return persons.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("persons"),
        money(F.sum("total_spend")).alias("total_spend"),
        exact_mean(F.col("total_spend"), 2, scale=2, as_type=MONEY_TYPE).alias("avg_spend"),
        exact_mean(F.col("order_count"), 2).alias("avg_orders"),
    )


def seller_customer_state_flows(
    stg_items: DataFrame, fct_orders: DataFrame, stg_sellers: DataFrame
) -> DataFrame:
    """Item flows from seller state to customer state with delivery time and lateness."""
    orders = fct_orders.select(
        "order_id", "customer_state", "actual_delivery_days", "is_late_delivery"
    )
    sellers = stg_sellers.select("seller_id", "seller_state")
    joined = (
        stg_items.select("order_id", "seller_id")
        .join(orders, "order_id")
        .join(sellers, "seller_id")
    )
    late = F.col("is_late_delivery")
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        exact_mean(F.col("actual_delivery_days"), 2).alias("avg_delivery_days"),
        F.count_if(late).alias("late_items"),
        round_ratio(F.count_if(late), F.count(late), 4).alias("late_rate"),
    )


def freight_ratio_by_category(stg_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Shipping cost relative to item price per English category."""
    products = dim_products.select("product_id", "product_category_name_english")
    joined = stg_items.select("product_id", "price", "shipping_value").join(
        products, "product_id"
    )
    price, shipping = F.sum("price"), F.sum("shipping_value")
    return joined.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("items"),
        money(price).alias("price"),
        money(shipping).alias("shipping"),
        round_ratio(shipping, price, 4, num_scale=2, den_scale=2).alias("freight_ratio"),
    )


def review_response_time(stg_reviews: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How long review answers take, per month of review creation."""
    created, answered = F.col("review_creation_date"), F.col("review_answer_timestamp")
    seconds = F.timestamp_diff("SECOND", created, answered)
    return (
        stg_reviews.select(month_start(created).alias("review_month"), seconds.alias("s"))
        .groupBy("review_month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("s").alias("answered"),
            round_ratio(F.sum("s"), F.count("s") * 3600, 2).alias("avg_answer_hours"),
            F.count_if(F.col("s") > late_after_days * 86400).alias("late_answers"),
        )
    )


def top_products_by_revenue(product_features: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest item revenue, ties at the cut kept."""
    products = product_features.select(
        "product_id",
        "product_category_name_english",
        F.col("total_revenue").alias("revenue"),
        "total_items_sold",
    )
    top = top_k_with_ties(products, [], "revenue", k, "revenue_rank")
    return top.select(
        "product_id", "product_category_name_english", "revenue", "total_items_sold", "revenue_rank"
    )


def basket_size_distribution(fct_orders: DataFrame) -> DataFrame:
    """Number and share of orders per item count (orders without items form a group)."""
    per_size = fct_orders.groupBy("item_count").agg(F.count(F.lit(1)).alias("orders"))
    # One row per distinct basket size: a handful of rows, so one window over
    # all of them is cheap.
    all_orders = F.sum("orders").over(Window.partitionBy())
    return per_size.select(
        "item_count",
        "orders",
        round_ratio(F.col("orders"), all_orders, 4).alias("share"),
    )


def shared_review_ids(order_reviews: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders."""
    return (
        order_reviews.groupBy("review_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("orders") >= 2)
    )


def repeat_buyers_by_state(fct_orders: DataFrame) -> DataFrame:
    """Share of persons per state who bought more than once.

    A person's state is that of their latest order (ties to the greatest
    ``order_id``).
    """
    persons = (
        fct_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max_by(
                F.col("customer_state"),
                F.struct("order_purchase_timestamp", "order_id", "customer_state"),
            ).alias("customer_state"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    repeat = F.count_if(F.col("orders") >= 2)
    return persons.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("persons"),
        repeat.alias("repeat_persons"),
        round_ratio(repeat, F.count(F.lit(1)), 4).alias("repeat_rate"),
    )


def monthly_gmv_by_state(fct_revenue: DataFrame) -> DataFrame:
    """Gross merchandise value and order count per purchase month and state."""
    return fct_revenue.groupBy("order_month", "customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        money(F.sum("gmv")).alias("gmv"),
        exact_mean(F.col("gmv"), 2, scale=2, as_type=MONEY_TYPE).alias("avg_gmv"),
    )


def weekly_revenue_trend(fct_revenue: DataFrame) -> DataFrame:
    """Weekly order count and revenue; weeks start on Sunday, empty weeks absent."""
    return fct_revenue.groupBy("order_week").agg(
        F.count(F.lit(1)).alias("order_count"),
        money(F.sum("gmv")).alias("gmv"),
        money(F.sum("total_order_value")).alias("total_order_value"),
        F.count_if(F.col("is_delivered")).alias("delivered_orders"),
    )


def monthly_kpi_summary(fct_orders: DataFrame) -> DataFrame:
    """Headline marketplace figures per purchase month."""
    late = F.col("is_late_delivery")
    return (
        fct_orders.withColumn("order_month", month_start(F.col("order_purchase_timestamp")))
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("order_status") == F.lit("canceled")).alias("canceled_orders"),
            F.count_if(F.col("is_delivered")).alias("delivered_orders"),
            money(F.sum(F.when(not_canceled(), F.col("total_payment_value")))).alias("gmv"),
            round_ratio(F.count_if(late), F.count(late), 4).alias("late_rate"),
            exact_mean(F.col("avg_review_score"), 2, scale=2).alias("avg_review_score"),
        )
    )


def top_sellers_by_month(seller_performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue sellers of each purchase month, ties at the cut kept."""
    per_seller = seller_performance.groupBy("seller_id", "order_month").agg(
        money(F.sum("total_revenue")).alias("revenue"),
        F.sum("item_count").cast("long").alias("items"),
    )
    top = top_k_with_ties(per_seller, ["order_month"], "revenue", k, "revenue_rank")
    return top.select("order_month", "seller_id", "revenue", "items", "revenue_rank")


def category_revenue_share(category_performance: DataFrame) -> DataFrame:
    """Each category's share of its month's item revenue."""
    cats = category_performance.select(
        "order_month",
        "product_category_name_english",
        F.col("total_revenue").alias("revenue"),
    )
    months = cats.groupBy("order_month").agg(money(F.sum("revenue")).alias("month_revenue"))
    return cats.join(months, "order_month").select(
        "order_month",
        "product_category_name_english",
        "revenue",
        "month_revenue",
        round_ratio(
            F.col("revenue"), F.col("month_revenue"), 4, num_scale=2, den_scale=2
        ).alias("revenue_share"),
    )


def delivery_performance_by_state(fct_deliveries: DataFrame) -> DataFrame:
    """Delivery speed and punctuality per customer state over delivered orders."""
    late = F.count_if(F.col("is_late_delivery"))
    with_date = F.count("actual_delivery_days")
    return (
        fct_deliveries.where(F.col("is_delivered"))
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            with_date.alias("with_delivery_date"),
            exact_mean(F.col("actual_delivery_days"), 2).alias("avg_delivery_days"),
            exact_mean(F.col("delivery_delay_days"), 2).alias("avg_delay_days"),
            late.alias("late_orders"),
            round_ratio(late, with_date, 4).alias("late_rate"),
        )
    )


def review_score_by_delivery_status(stg_reviews: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Review scores of early, on-time, late and unknown deliveries."""
    orders = fct_orders.select("order_id", "delivery_status")
    score = F.col("review_score")
    return (
        stg_reviews.select("order_id", "review_score")
        .join(orders, "order_id")
        .groupBy("delivery_status")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            exact_mean(score, 2).alias("avg_review_score"),
            round_ratio(F.count_if(score == 1), F.count(score), 4).alias("one_star_share"),
        )
    )


def payment_mix_by_month(fct_payments: DataFrame) -> DataFrame:
    """Payment count, value and value share per payment type and purchase month."""
    mix = fct_payments.groupBy("order_month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        money(F.sum("payment_value")).alias("payment_value"),
        exact_mean(F.col("payment_installments"), 2).alias("avg_installments"),
    )
    months = mix.groupBy("order_month").agg(F.sum("payment_value").alias("month_value"))
    return mix.join(months, "order_month").select(
        "order_month",
        "payment_type",
        "payments",
        "payment_value",
        round_ratio(
            F.col("payment_value"), F.col("month_value"), 4, num_scale=2, den_scale=2
        ).alias("value_share"),
        "avg_installments",
    )


def installment_profile(stg_payments: DataFrame) -> DataFrame:
    """Number and value of payments per installment count."""
    return stg_payments.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        money(F.sum("payment_value")).alias("total_value"),
        exact_mean(F.col("payment_value"), 2, scale=2, as_type=MONEY_TYPE).alias("avg_value"),
    )


def cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Persons of each first-purchase month who buy again in each later month."""
    orders = fct_orders.where(F.col("customer_id").isNotNull()).select(
        "customer_id", month_start(F.col("order_purchase_timestamp")).alias("month")
    )
    cohorts = orders.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        orders.distinct()
        .join(cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            months_between_calendar(F.col("month"), F.col("cohort_month")).alias("months_since"),
        )
        .agg(F.count(F.lit(1)).alias("active_persons"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_persons",
        "cohort_size",
        round_ratio(F.col("active_persons"), F.col("cohort_size"), 4).alias("retention"),
    )


def seller_cohort_retention(stg_items: DataFrame, stg_orders: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """Sellers of each first-sale month still selling in each later month.

    Only items of known sellers count, and only in orders that aren't canceled. Items
    and orders are reduced to one row per order and seller, and per order and month, before
    they meet, so repeated rows and a seller with a large share of them cost little.
    """
    months = stg_orders.where(not_canceled()).select("order_id", month_start(F.col("order_purchase_timestamp")).alias("order_purchase_timestamp"))
    sold = stg_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    sales = sold.join(months.distinct(), "order_id").select("seller_id", "order_purchase_timestamp").distinct()
    known = sales.join(stg_sellers.select("seller_id"), "seller_id", "left_semi")
    retained = cohort_retention(known.withColumnRenamed("seller_id", "customer_id"))
    return retained.withColumnRenamed("active_persons", "active_sellers")


def review_text_quality(order_reviews: DataFrame) -> DataFrame:
    """Per review score: how many reviews carry a comment, how long comments are and how many shout.

    A message of blanks and line breaks only is no comment. A comment shouts if it has
    upper-case letters and no lower-case ones, in any script. Lengths count code points.
    """
    message = F.col("review_comment_message")
    comment = F.when(message.rlike("[^ \\t\\r\\n]"), message)
    shouted = comment.rlike("\\p{Lu}") & ~comment.rlike("\\p{Ll}")
    comments = F.count("comment")
    return order_reviews.select("review_score", comment.alias("comment"), shouted.alias("shouted")).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        comments.alias("comments"),
        round_ratio(comments, F.count(F.lit(1)), 4).alias("comment_share"),
        exact_mean(F.length("comment"), 2).alias("avg_comment_length"),
        round_ratio(F.count_if("shouted"), comments, 4).alias("shouted_share"),
    )


def late_delivery_causes(orders: DataFrame, order_items: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Late deliveries per purchase month, by who caused them.

    A parcel that reached the carrier after the first shipping deadline among the order's items
    is the seller's fault, otherwise the carrier's. Without either time the cause
    is unknown. Takes raw tables, as handover and deadline are compared as instants;
    lateness counts local calendar days. Repeated rows of an order count as one.
    """
    arrived = local_time(F.col("order_delivered_customer_date"), zone)
    promised = local_time(F.col("order_estimated_delivery_date"), zone)
    late = (
        orders.where(F.col("order_status") == "delivered")
        .withColumn("delay", days_between(arrived, promised))
        .where(F.col("delay") > 0)
        .groupBy("order_id")
        .agg(
            F.min("order_purchase_timestamp").alias("purchased_at"),
            F.max("order_delivered_carrier_date").alias("handed_over"),
            F.max("delay").alias("delay"),
        )
    )
    deadlines = order_items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("deadline"))
    in_time = F.col("handed_over") <= F.col("deadline")
    cause = F.when(in_time, "carrier").when(~in_time, "seller").otherwise("unknown")
    causes = (
        late.join(deadlines, "order_id", "left")
        .groupBy(month_start(local_time(F.col("purchased_at"), zone)).alias("order_month"), cause.alias("cause"))
        .agg(F.count(F.lit(1)).alias("late_orders"), exact_mean(F.col("delay"), 2).alias("avg_delay_days"))
    )
    of_month = F.sum("late_orders").over(Window.partitionBy("order_month"))
    return causes.select(
        "order_month", "cause", "late_orders", round_ratio(F.col("late_orders"), of_month, 4).alias("late_share"), "avg_delay_days"
    )
