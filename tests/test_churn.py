"""The repurchase model finds a planted habit; all persons are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.operators.churn import churn_model

SCHEMA = "customer_id string, order_count long, recency_days long, total_spend decimal(18,2), late_delivery_count long, avg_review_score double, bought_again boolean"


def _persons(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(600):
        orders = rng.choice([1, 1, 2, 5])
        rows.append((f"p{i}", orders, rng.randrange(400), None, 0, rng.choice([None, 4.0]), rng.random() < (0.8 if orders == 5 else 0.1)))
    return rows


def test_frequent_buyers_score_higher_and_the_future_is_not_read(spark):
    now = _persons(2)
    unknown = [(*row[:-1], None) for row in now]
    found = {r.customer_id: r.repurchase_probability for r in churn_model(spark.createDataFrame(_persons(1), SCHEMA), spark.createDataFrame(unknown, SCHEMA)).collect()}
    assert len(found) == len(now)
    again, left = ([found[r[0]] for r in now if r[-1] is bought] for bought in (True, False))
    auc = sum((a > b) + (a == b) / 2 for a in again for b in left) / (len(again) * len(left))
    assert auc > 0.75


def test_nobody_to_learn_from(spark):
    found = churn_model(spark.createDataFrame([], SCHEMA), spark.createDataFrame(_persons(3)[:2], SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("p0", None), ("p1", None)]


def test_the_earlier_snapshot_is_computed_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(days):
        read.add(1)
        return days

    earlier = spark.createDataFrame(_persons(4), SCHEMA).withColumn("recency_days", counted("recency_days"))
    churn_model(earlier, spark.createDataFrame(_persons(5), SCHEMA)).collect()
    assert read.value == 600
