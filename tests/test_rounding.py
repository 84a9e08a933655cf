"""Exact rounding helpers agree with exact rational arithmetic, ties included."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketlens.functions import exact_mean, round_money, round_ratio


def _half_away(value: Fraction, places: int) -> Fraction:
    scaled = value * 10**places
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return Fraction(whole if scaled >= 0 else -whole, 10**places)


@pytest.mark.parametrize("places", [2, 4])
def test_round_ratio_matches_exact_fractions(spark, places):
    rng = random.Random(places)
    pairs = [(rng.randrange(-10**9, 10**9), rng.randrange(1, 10**6)) for _ in range(400)]
    # Exact ties and tiny or huge denominators.
    pairs += [(1, 8), (-1, 8), (5, 1000), (125, 10000), (23, 40), (1, 3), (2, 3), (10**12, 7), (7, 10**12)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d"), places).alias("r")).collect()
    for row in got:
        expected = float(_half_away(Fraction(row.n, row.d), places))
        assert row.r == expected, (row.n, row.d)


def test_zero_denominator_gives_null(spark):
    df = spark.createDataFrame([(5, 0)], "n long, d long")
    assert df.select(round_ratio(F.col("n"), F.col("d"), 2)).first()[0] is None


def test_money_mean_rounds_exact_cents(spark):
    rng = random.Random(7)
    groups = {g: [Decimal(rng.randrange(1, 100000)) / 100 for _ in range(rng.randrange(1, 30))] for g in range(50)}
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g long, v decimal(18,2)")
    got = dict(
        df.groupBy("g")
        .agg(exact_mean(F.col("v"), 2, scale=2, as_type="decimal(18,2)").alias("m"))
        .collect()
    )
    for g, values in groups.items():
        exact = _half_away(Fraction(sum(values)) / len(values), 2)
        assert Fraction(got[g]) == exact


def test_round_money_uses_shortest_decimal_text(spark):
    df = spark.createDataFrame([(12.345,), (2.675,), (0.125,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_money(F.col("x"))).collect()]
    assert got == [Decimal("12.35"), Decimal("2.68"), Decimal("0.13"), Decimal("-0.13"), None]
