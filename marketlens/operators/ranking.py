"""Top-k per group with ties kept, without sorting whole groups in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    k: int,
    rank_name: str,
) -> DataFrame:
    """Rows whose rank by descending ``value`` within their group is at most ``k``.

    The rank is 1 + the number of rows of the group with a strictly higher
    value, so every row tied at the cut is kept. Rows with a NULL value are
    not ranked.

    Within groups, Spark applies the limit on the rank before the shuffle, so
    only each partition's best rows of a group travel. Without groups, one
    window would hold all rows: instead the distinct values are counted, a
    distributed top-k keeps the ``k`` highest, those are ranked, and the rows are
    found by joining back on the value.
    """
    ranked = df.where(F.col(value).isNotNull())
    if group_by:
        in_group = Window.partitionBy(*group_by).orderBy(F.col(value).desc())
        best = ranked.withColumn("_rank", F.rank().over(in_group)).where(F.col("_rank") <= k)
        return best.withColumn(rank_name, F.col("_rank").cast("long")).drop("_rank")
    counted = ranked.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    best = counted.orderBy(F.col(value).desc()).limit(k)
    by_value = Window.orderBy(F.col(value).desc())
    higher_rows = F.sum("_rows").over(by_value.rowsBetween(Window.unboundedPreceding, -1))
    top_values = (
        best.withColumn(rank_name, (F.coalesce(higher_rows, F.lit(0)) + 1).cast("long"))
        .where(F.col(rank_name) <= k)
        .select(value, rank_name)
    )
    return df.join(top_values, value)
