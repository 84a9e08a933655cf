"""Delivery models trained on the order feature table with Spark ML.

Training and scoring are distributed Spark ML pipelines. Orders are split by
local purchase time: the model learns from orders before ``split_at`` and
scores the orders from then on, as it would score new orders. Model choices
(feature groups, regularisation) are made on the last months before
``split_at``, never on the scored orders.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored

SPLIT_AT = dt.datetime(2023, 3, 1)
VALIDATION_MONTHS = 6

# Feature groups of columns known when an order is placed; identifiers, the
# purchase time and the delivery outcomes are never features. Lateness is
# seasonal, so calendar fields are categories, not numbers.
CALENDAR = ("order_month", "order_hour")
WEEKDAY = ("order_day_of_week",)
REGION = ("customer_state",)
BASKET = (
    "item_count",
    "seller_count",
    "category_count",
    "total_items_price",
    "avg_item_price",
    "total_shipping_value",
    "avg_product_weight_g",
    "avg_product_volume_cm3",
)
PAYMENT = (
    "total_payment_value",
    "max_payment_installments",
    "payment_type_count",
    "has_credit_card",
    "has_boleto",
    "has_voucher",
    "has_debit_card",
)
NUMERIC_GROUPS = {"basket": BASKET, "payment": PAYMENT}
CATEGORICAL = frozenset(CALENDAR + WEEKDAY + REGION)
FEATURE_SETS = (
    CALENDAR,
    CALENDAR + REGION,
    CALENDAR + BASKET,
    CALENDAR + REGION + BASKET,
    CALENDAR + WEEKDAY + REGION + BASKET + PAYMENT,
)
REG_PARAMS = (0.01, 0.1, 1.0)


def _prepared(order_features: DataFrame) -> DataFrame:
    features = sorted(set(itertools.chain.from_iterable(FEATURE_SETS)))
    cols = []
    for c in features:
        if c in CATEGORICAL:
            cols.append(F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c))
        else:
            cols.append(F.col(c).cast("double").alias(c))
    return order_features.select(
        "order_id",
        "meta_order_purchase_timestamp",
        "actual_delivery_days",
        "is_late_delivery",
        *cols,
    )


def _column_stages(columns: tuple[str, ...]) -> list:
    """Steps that turn each column into a vector of its own or, if numeric, of its group.

    None depends on the other columns, so they are fitted once for all feature sets.
    """
    numeric = [c for c in columns if c not in CATEGORICAL]
    categorical = [c for c in columns if c in CATEGORICAL]
    stages: list = []
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=[f"{c}_filled" for c in numeric], strategy="median"))
    for name, group in NUMERIC_GROUPS.items():
        if set(group) <= set(numeric):
            stages += [
                VectorAssembler(inputCols=[f"{c}_filled" for c in group], outputCol=name, handleInvalid="keep"),
                StandardScaler(inputCol=name, outputCol=f"{name}_scaled", withMean=True),
            ]
    if categorical:
        indexed = [f"{c}_index" for c in categorical]
        encoded = [f"{c}_vector" for c in categorical]
        stages += [
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        ]
    return stages


def _assembler(columns: tuple[str, ...]) -> VectorAssembler:
    """Joins the vectors of a feature set."""
    vectors = [f"{name}_scaled" for name, group in NUMERIC_GROUPS.items() if set(group) <= set(columns)]
    vectors += [f"{c}_vector" for c in columns if c in CATEGORICAL]
    return VectorAssembler(inputCols=vectors, outputCol="features")


def _before(split_at: dt.datetime):
    return F.col("meta_order_purchase_timestamp") < F.lit(split_at).cast("timestamp_ntz")


def _months_before(moment: dt.datetime, months: int) -> dt.datetime:
    index = moment.year * 12 + moment.month - 1 - months
    return moment.replace(year=index // 12, month=index % 12 + 1)


def _select_and_fit(train: DataFrame, split_at: dt.datetime, estimator, evaluator) -> PipelineModel:
    """Pick the feature set and regularisation on the last months before ``split_at``."""
    cut = _months_before(split_at, VALIDATION_MONTHS)
    early, validation = train.where(_before(cut)), train.where(~_before(cut))
    best, best_score = None, None
    every = tuple(dict.fromkeys(itertools.chain.from_iterable(FEATURE_SETS)))
    prepare = Pipeline(stages=_column_stages(every)).fit(early)
    for columns in FEATURE_SETS:
        # Only what the model reads, so that steps of other columns aren't computed.
        ready, held_out = (
            _assembler(columns).transform(prepare.transform(rows)).select("label", "features") for rows in (early, validation)
        )
        for reg in REG_PARAMS:
            score = evaluator.evaluate(estimator.copy({estimator.regParam: reg}).fit(ready).transform(held_out))
            if not evaluator.isLargerBetter():
                score = -score
            if best_score is None or score > best_score:
                best, best_score = (columns, reg), score
    columns, reg = best
    final = Pipeline(stages=[*_column_stages(columns), _assembler(columns), estimator.copy({estimator.regParam: reg})])
    return final.fit(train)


def late_delivery_classifier(
    order_features: DataFrame, split_at: dt.datetime = SPLIT_AT
) -> DataFrame:
    """Late-delivery probability of each delivered order from ``split_at`` on.

    An L2-regularised logistic regression learns from earlier orders with a
    known outcome. Returns ``order_id``, the true ``is_late_delivery`` and
    ``late_probability``.
    """
    rows = _prepared(order_features).where(F.col("is_late_delivery").isNotNull())
    # Stored, as training reads the rows many times and scoring once more.
    rows = stored(rows.withColumn("label", F.col("is_late_delivery").cast("double")), "model-rows")
    train, score = rows.where(_before(split_at)), rows.where(~_before(split_at))
    estimator = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50)
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    model = _select_and_fit(train, split_at, estimator, evaluator)
    return model.transform(score).select(
        "order_id",
        "is_late_delivery",
        vector_to_array("probability")[1].alias("late_probability"),
    )


def delivery_days_regressor(
    order_features: DataFrame, split_at: dt.datetime = SPLIT_AT
) -> DataFrame:
    """Predicted delivery days of each delivered order from ``split_at`` on.

    A regularised linear regression learns from earlier orders with a known
    delivery time, with feature set and regularisation chosen on the last
    months before ``split_at``. Returns ``order_id``,
    ``actual_delivery_days`` and ``predicted_delivery_days``.
    """
    rows = _prepared(order_features).where(F.col("actual_delivery_days").isNotNull())
    # Stored, as training reads the rows many times and scoring once more.
    rows = stored(rows.withColumn("label", F.col("actual_delivery_days").cast("double")), "model-rows")
    train, score = rows.where(_before(split_at)), rows.where(~_before(split_at))
    estimator = LinearRegression(labelCol="label", featuresCol="features", maxIter=50)
    evaluator = RegressionEvaluator(labelCol="label", metricName="rmse")
    model = _select_and_fit(train, split_at, estimator, evaluator)
    return model.transform(score).select(
        "order_id",
        "actual_delivery_days",
        F.col("prediction").alias("predicted_delivery_days"),
    )


def regression_error(predictions: DataFrame, metric: str = "rmse") -> float:
    """Error of ``predicted_delivery_days`` against ``actual_delivery_days``."""
    return RegressionEvaluator(
        labelCol="actual_delivery_days", predictionCol="predicted_delivery_days", metricName=metric
    ).evaluate(predictions.withColumn("actual_delivery_days", F.col("actual_delivery_days").cast("double")))
