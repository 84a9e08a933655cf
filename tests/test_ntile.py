"""The distributed ntile equals Spark's single-partition ntile."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ntile import global_ntile, ntiles_by_cuts, tile_of_position


@pytest.mark.parametrize("rows", [1, 2, 3, 4, 5, 7, 13, 200])
def test_tile_formula_matches_builtin(spark, rows):
    df = spark.range(1, rows + 1).withColumnRenamed("id", "i")
    ours = df.select("i", tile_of_position(F.col("i"), rows, 4).alias("t"))
    builtin = df.select("i", F.ntile(4).over(Window.orderBy("i")).alias("t"))
    assert sorted(ours.collect()) == sorted(builtin.collect())


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_global_ntile_with_ties_and_nulls(spark, partitions):
    rng = random.Random(partitions)
    data = [
        (i, None if rng.random() < 0.05 else rng.choice([1, 1, 1, 2, 3, 5, 8]), f"k{rng.randrange(50):03d}")
        for i in range(2000)
    ]
    df = spark.createDataFrame(data, "id long, x long, k string").repartition(5)
    order = [F.col("x").asc_nulls_first(), F.col("k").asc_nulls_first(), F.col("id").asc()]
    ours = global_ntile(df, order, 4, "tile", num_partitions=partitions)
    builtin = df.withColumn("tile", F.ntile(4).over(Window.orderBy(*order)))
    assert sorted(ours.collect()) == sorted(builtin.collect())


def test_global_ntile_plan_has_no_single_partition_exchange(spark):
    df = spark.range(0, 1000).withColumn("x", F.col("id") % 7)
    ours = global_ntile(df, [F.col("x").asc(), F.col("id").asc()], 4, "tile")
    plan = ours._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Window" not in plan


@pytest.mark.parametrize("rows", [0, 1, 3, 6, 1999])
@pytest.mark.parametrize("partitions", [1, 7])
def test_ntiles_by_cuts_with_ties_and_nulls(spark, rows, partitions):
    rng = random.Random(rows)
    data = [(i, rng.choice([None, 1, 1, 2, 8]), rng.choice([None, "a", "b"])) for i in range(rows)]
    df = spark.createDataFrame(data, "id long, x long, k string").repartition(3)
    tiles = ntiles_by_cuts(df, {"falling": -F.col("x"), "rising": F.col("x") / 4}, [F.col("k"), F.col("id")], 4, partitions)
    ties = [F.col("k").asc_nulls_first(), F.col("id").asc()]
    builtin = df.select(
        "*",
        F.ntile(4).over(Window.orderBy(F.col("x").desc_nulls_first(), *ties)).alias("falling"),
        F.ntile(4).over(Window.orderBy(F.col("x").asc_nulls_first(), *ties)).alias("rising"),
    )
    assert sorted(df.select("*", *tiles).collect(), key=lambda r: r.id) == sorted(builtin.collect(), key=lambda r: r.id)
