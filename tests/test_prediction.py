"""Delivery models beat chance and a constant guess on held-out months."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import prediction
from marketlens.operators.prediction import regression_error
from support import data_dir


def test_late_delivery_classifier_ranks_late_orders_higher(spark):
    scored = jobs.late_delivery_classifier(spark, data_dir("sf0.01")).cache()
    assert scored.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored.withColumn("label", F.col("is_late_delivery").cast("double")))
    assert auc >= 0.55


def test_delivery_days_regressor_beats_training_mean_on_held_out_months(spark):
    folder = data_dir("sf0.01")
    predictions = jobs.delivery_days_regressor(spark, folder).cache()
    features = jobs.fct_order_features(spark, folder)
    train_mean = (
        features.where("meta_order_purchase_timestamp < timestamp_ntz'2023-03-01 00:00:00'")
        .agg(F.avg("actual_delivery_days"))
        .first()[0]
    )
    baseline = predictions.withColumn("predicted_delivery_days", F.lit(train_mean))
    assert regression_error(predictions) < regression_error(baseline)


def test_missing_numbers_are_filled_in_once_for_all_feature_sets(spark, monkeypatch):
    made, imputer = [], prediction.Imputer

    def counted(**settings):
        made.append(settings)
        return imputer(**settings)

    monkeypatch.setattr(prediction, "Imputer", counted)
    jobs.late_delivery_classifier(spark, data_dir("sf0.001"))
    assert len(made) <= 2  # to choose the model, and to train the chosen one
