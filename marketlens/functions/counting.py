"""Distinct counts that don't move rows once per counted column."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def distinct_in_small_group(col: Column | str) -> Column:
    """Aggregate: the number of distinct non-NULL values, for groups such as an order, which hold few of them.

    The values of a group are kept as a set, so the rows need no second shuffle by value. Groups
    without a limit need ``count_distinct``.
    """
    return F.size(F.collect_set(col)).cast("long")


def first_of_each(*keys: str) -> Column:
    """True on one row of each combination of ``keys``, NULL being a value.

    Summing it counts combinations. Where the rows already lie together by
    one of the keys, as after a join on it, nothing moves.
    """
    return F.row_number().over(Window.partitionBy(*keys).orderBy(keys[0])) == 1
