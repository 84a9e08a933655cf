"""How likely each person is to buy again."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored

FEATURES = ("orders", "recency", "spend", "late_share", "score", "has_score")


def _features(snapshot: DataFrame) -> DataFrame:
    score = F.col("avg_review_score")
    return snapshot.select(
        "customer_id",
        F.log1p("order_count").alias("orders"),
        F.log1p("recency_days").alias("recency"),
        F.log1p(F.coalesce(F.col("total_spend").cast("double"), F.lit(0.0))).alias("spend"),
        (F.col("late_delivery_count") / F.col("order_count")).alias("late_share"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
        score.isNotNull().cast("double").alias("has_score"),
        F.col("bought_again").cast("double").alias("label"),
    )


def churn_model(earlier: DataFrame, now: DataFrame) -> DataFrame:
    """``customer_id, repurchase_probability`` of everybody in ``now``, learned from ``earlier``.

    Both are snapshots from :func:`marketlens.operators.features.customer_churn_snapshot`. Whether
    the persons of ``earlier`` bought again must be known by the day of ``now``; what ``now`` says about that
    isn't read. Without anybody to learn from, probabilities are null.
    """
    # Training reads its rows several times; stored, the snapshot behind them is computed once.
    train = stored(_features(earlier).where(F.col("label").isNotNull()), "churn-features")
    people = _features(now).drop("label")
    if train.isEmpty():
        return people.select("customer_id", F.lit(None).cast("double").alias("repurchase_probability"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(regParam=0.01, maxIter=50),
        ]
    ).fit(train)
    return model.transform(people).select("customer_id", vector_to_array("probability")[1].alias("repurchase_probability"))
