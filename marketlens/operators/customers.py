"""Customer lifetime totals, RFM quartile scores and named segments.

From the enriched orders on, ``customer_id`` holds the person
(``customer_unique_id``), not the account. The functions take
``corrected=False`` to reproduce the legacy definitions exactly, including their
known faults, and ``corrected=True`` for the intended result:

* lifetime totals group by person *and address* and join individual reviews
  before summing, so a reviewed-twice order counts twice; corrected, there is
  one row per person and reviews are reduced per order first;
* recency is ranked ascending, so the stalest buyers score 4; corrected, the
  most recent score 4;
* scores are joined back on the person alone, so ``k`` address rows give
  ``k * k`` rows; corrected, there is one row per person;
* two at-risk segments are tested after ``loyal`` and never occur; corrected,
  they are tested first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import money, round_ratio, unrounded_ratio
from marketlens.operators.ntile import global_ntile, ntiles_by_cuts
from marketlens.session import reliable_checkpoint

ADDRESS = ("customer_city", "customer_state", "customer_zip_code_prefix")
LIFETIME_MEASURES = (
    "order_count",
    "first_order_date",
    "last_order_date",
    "total_spend",
    "avg_order_value",
    "total_items_purchased",
    "avg_review_score",
    "is_repeat_customer",
)
SCORES = ("recency_score", "frequency_score", "monetary_score")


def _order_totals() -> list[Column]:
    """Per-group order measures shared by both forms of the lifetime totals."""
    spend = F.sum("total_payment_value")
    return [
        F.count("order_id").alias("order_count"),
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        money(spend).alias("total_spend"),
        unrounded_ratio(spend, F.count("total_payment_value"), num_scale=2).alias(
            "avg_order_value"
        ),
        F.sum("item_count").alias("total_items_purchased"),
    ]


def _mean_score(score_sum: Column, score_count: Column) -> Column:
    """Mean review score to 2 decimals, half away from zero; NULL without scores."""
    return round_ratio(score_sum, score_count, 2)


def int_customers_with_orders(
    orders_enriched: DataFrame, stg_reviews: DataFrame, corrected: bool = False
) -> DataFrame:
    """Lifetime order totals per person (and, uncorrected, per address).

    Uncorrected: enriched orders left-join individual reviews and group by
    person, city, state and ZIP; an order with ``k`` reviews counts ``k``
    times. Corrected: one row per person with the address of their latest
    order (ties to the greatest ``order_id``), each review counted once.
    Canceled orders count in both.
    """
    orders = orders_enriched.select(
        "order_id",
        "customer_id",
        *ADDRESS,
        "order_purchase_timestamp",
        "total_payment_value",
        "item_count",
    )
    if not corrected:
        joined = orders.join(
            stg_reviews.select("order_id", "review_score"), "order_id", "left"
        )
        score = F.col("review_score")
        out = joined.groupBy("customer_id", *ADDRESS).agg(
            *_order_totals(), _mean_score(F.sum(score), F.count(score)).alias("avg_review_score")
        )
    else:
        per_order_reviews = stg_reviews.groupBy("order_id").agg(
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("score_count"),
        )
        person_reviews = (
            orders.select("customer_id", "order_id")
            .distinct()
            .join(per_order_reviews, "order_id")
            .groupBy("customer_id")
            .agg(
                F.sum("score_sum").alias("score_sum"),
                F.sum("score_count").alias("score_count"),
            )
        )
        # Latest order first, then the greatest order_id; the address itself
        # breaks any remaining tie so a retried task picks the same row.
        latest = F.struct("order_purchase_timestamp", "order_id", *ADDRESS)
        totals = orders.groupBy("customer_id").agg(
            F.max_by(F.struct(*ADDRESS), latest).alias("address"),
            *_order_totals(),
        )
        out = totals.join(
            person_reviews, totals["customer_id"].eqNullSafe(person_reviews["customer_id"]), "left"
        ).select(
            totals["customer_id"],
            *[F.col(f"address.{c}").alias(c) for c in ADDRESS],
            *LIFETIME_MEASURES[:-2],
            _mean_score(F.col("score_sum"), F.col("score_count")).alias("avg_review_score"),
        )
    return out.select(
        "customer_id",
        *ADDRESS,
        *LIFETIME_MEASURES[:-1],
        (F.col("order_count") > 1).alias("is_repeat_customer"),
    )


TIES = ("customer_id", "customer_state", "customer_city", "customer_zip_code_prefix")


def spend_quartiles(customers_with_orders: DataFrame) -> DataFrame:
    """Exact spend quartile of every lifetime row, ties broken by person and address."""
    scored = global_ntile(
        customers_with_orders.select("customer_id", *ADDRESS, "total_spend"),
        [F.col(c).asc_nulls_first() for c in ("total_spend", *TIES)],
        4,
        "spend_quartile",
    )
    return scored.select("customer_id", *ADDRESS, "total_spend", "spend_quartile")


def rfm_scores(customers_with_orders: DataFrame, corrected: bool = False) -> DataFrame:
    """Lifetime rows with ``recency_days`` and the three quartile scores.

    The anchor is the date of the latest order in the data. Quartiles sort
    with NULLs first and the first ``N mod 4`` tiles get one extra row; ties
    are broken by person (and, uncorrected, state, city and ZIP) so the
    scores are deterministic and computed once.

    Recency is the anchor minus the last order's date, so ranking by recency
    is ranking by that date in reverse; the ranking therefore needs no anchor,
    which is read afterwards from the checkpointed rows (one value). The rows are
    written once, and one sort of the keys serves all three rankings. Every column of the
    input is kept, so later joins read the checkpoint instead of recomputing the
    lifetime totals.
    """
    rows = reliable_checkpoint(customers_with_orders)
    ties = [F.col(c) for c in (TIES[:1] if corrected else TIES)]
    last_day = F.to_date("last_order_date")
    # Ascending recency is descending date; NULL dates stay first either way.
    day = F.unix_date(last_day)
    ranked = {
        "recency_score": day if corrected else -day,
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("total_spend"),
    }
    scored = rows.select("*", *ntiles_by_cuts(rows, ranked, ties, 4))
    anchor = scored.agg(F.to_date(F.max("last_order_date"))).first()[0]
    return scored.withColumn(
        "recency_days",
        F.datediff(F.lit(anchor).cast("date"), last_day).cast("long"),
    ).withColumn(
        "rfm_total_score",
        F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"),
    )


def fct_customer_orders(scores: DataFrame, corrected: bool = False) -> DataFrame:
    """RFM quartile scores per person.

    ``scores`` is the output of ``rfm_scores``: lifetime rows with their
    scores. Uncorrected, each lifetime row left-joins every scored row of the
    same person, so ``k`` address rows give ``k * k`` rows and a NULL person
    gets NULL scores. Corrected, the scored rows, one per person.
    """
    score_cols = ("recency_days", *SCORES, "rfm_total_score")
    if corrected:
        return scores.select("customer_id", *LIFETIME_MEASURES, *score_cols)
    right = scores.select(F.col("customer_id").alias("scored_customer_id"), *score_cols)
    return (
        scores.select("customer_id", *LIFETIME_MEASURES)
        .join(right, F.col("customer_id") == F.col("scored_customer_id"), "left")
        .select("customer_id", *LIFETIME_MEASURES, *score_cols)
    )


def segment(corrected: bool = False) -> Column:
    """Named RFM segment of ``recency_score``, ``frequency_score`` and ``monetary_score``.

    The first matching rule wins; NULL scores fall through to ``other``.
    """
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    rules = [
        ("champions", (r == 4) & (f == 4) & (m == 4)),
        ("loyal", (f >= 3) & (m >= 3)),
        ("potential_loyalist", (r >= 3) & (f >= 2)),
        ("promising", (r >= 3) & (f == 1) & (m <= 2)),
        ("new_customer", (r >= 3) & (f == 1)),
        ("needs_attention", (r == 2) & (f >= 2) & (m >= 2)),
        ("cant_lose_them", (r == 1) & (f >= 3) & (m >= 3)),
        ("at_risk", (r <= 2) & (f >= 3) & (m >= 3)),
        ("frequent_low_spender", (r <= 2) & (f >= 3)),
        ("lost", (r == 1) & (f == 1) & (m == 1)),
        ("hibernating", (r <= 2) & (f <= 2)),
    ]
    if corrected:
        # The two at-risk rules are subsets of 'loyal'; test them before it.
        names = [n for n, _ in rules]
        order = ["champions", "cant_lose_them", "at_risk"] + [
            n for n in names if n not in ("champions", "cant_lose_them", "at_risk")
        ]
        by_name = dict(rules)
        rules = [(n, by_name[n]) for n in order]
    expr = None
    for name, cond in rules:
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("other")


def dim_customers(scores: DataFrame, corrected: bool = False) -> DataFrame:
    """Named RFM segment per person (uncorrected: per person-address pair).

    Uncorrected, each lifetime row left-joins every scored row of the person
    and the address comes from the lifetime row.
    """
    if corrected:
        return scores.select("customer_id", *ADDRESS, segment(True).alias("customer_segment"))
    right = scores.select(F.col("customer_id").alias("scored_customer_id"), *SCORES)
    return (
        scores.select("customer_id", *ADDRESS)
        .join(right, F.col("customer_id") == F.col("scored_customer_id"), "left")
        .select("customer_id", *ADDRESS, segment(False).alias("customer_segment"))
    )


def customer_address_history(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Each person's ZIP prefixes over time, as periods that follow one another without gaps.

    A period is a run of purchases with the same prefix (a null one is a value of its own)
    and ends where the next begins. Of purchases at the same time, the one with the greatest order id, then account
    id, counts.

    Purchases that change nothing within their month are dropped first. What
    is left of a person is a few rows per month, so one who buys very often makes no large
    group when the months are put in line.
    """
    person, at, zip_code = F.col("customer_unique_id"), F.col("order_purchase_timestamp"), "customer_zip_code_prefix"
    accounts = stg_customers.select(F.col("customer_id").alias("account"), person.alias("customer_id"), zip_code)
    bought = stg_orders.select(F.col("customer_id").alias("account"), "order_id", at.alias("valid_from")).join(accounts, "account")
    by_month = bought.withColumn("month", F.trunc("valid_from", "month")).repartition("customer_id", "month")
    single = by_month.groupBy("customer_id", "month", "valid_from").agg(F.max_by(zip_code, F.struct("order_id", "account")).alias(zip_code))

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        line = Window.partitionBy(*group).orderBy("valid_from")
        before = F.lag(F.struct(zip_code)).over(line)
        marked = rows.withColumn("before", before)
        return marked.where(F.col("before").isNull() | ~F.col(zip_code).eqNullSafe(F.col("before")[zip_code])).drop("before")

    runs = changes(changes(single, "customer_id", "month"), "customer_id")
    valid_to = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return runs.select("customer_id", zip_code, "valid_from", valid_to.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())
