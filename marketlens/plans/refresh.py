"""Bringing a stored table up to date by rewriting only the months that changed.

The table lies in one folder per month. Which months changed is found by comparing
fingerprints of their rows, old and new: a count and two sums of row hashes, which
don't depend on the order of rows and need no shuffle of them. Changed months are
written beside the old ones, and one switch makes readers see them all at once. Folders
of unchanged months are not touched. A run that stopped is repeated from the
state that readers still see, and ends in the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import money
from marketlens.session import remove_output
from marketlens.sources.versions import current_folders, new_version, read_table, switch

_PART = "part"  # names the folder of a month; the month itself stays a column of the rows


def _part(month: str) -> Column:
    return F.coalesce(F.date_format(month, "yyyy-MM"), F.lit("none"))


def _fingerprints(rows: DataFrame, month: str, name: str) -> DataFrame:
    # Spark's hashes skip nulls, so which columns are null is hashed as well.
    values = [*rows.columns, F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    found = rows.groupBy(_part(month).alias(_PART)).agg(F.count(F.lit(1)).alias("n"), *sums)
    return found.select(_PART, F.struct("n", "sum1", "sum2").alias(name))


def refresh_by_month(rows: DataFrame, path: str, month: str = "order_month") -> list[str]:
    """Make the table at ``path`` hold ``rows``; returns the months rewritten or emptied, as ``yyyy-MM``.

    ``month`` is the date column whose month decides where a row lies; rows without one
    form a part of their own, ``none``. The first call writes all months.
    """
    spark = rows.sparkSession
    folders = {name.split("=")[-1]: name for name in current_folders(spark, path) or []}
    new = _fingerprints(rows, month, "new")
    if folders:
        both = new.join(_fingerprints(read_table(spark, path, rows.schema), month, "old"), _PART, "full")
    else:
        both = new.withColumn("old", F.lit(None))
    different = both.where(~F.col("new").eqNullSafe(F.col("old"))).select(_PART, F.col("new").isNotNull())
    changed = dict(different.collect())  # one row per month
    if not changed and folders:
        return []
    filled = sorted(part for part, has_rows in changed.items() if has_rows)
    version = new_version()
    if filled:
        try:
            parts = rows.withColumn(_PART, _part(month)).where(F.col(_PART).isin(filled))
            parts.hint("rebalance", _PART).write.partitionBy(_PART).parquet(f"{path}/{version}")
        except Exception:
            remove_output(spark, f"{path}/{version}")
            raise
    kept = {part: folder for part, folder in folders.items() if part not in changed}
    switch(spark, path, sorted((kept | {part: f"{version}/{_PART}={part}" for part in filled}).values()))
    return sorted(changed)


def refresh_revenue_by_month(revenue: DataFrame, path: str) -> DataFrame:
    """Bring the stored revenue table at ``path`` up to date; ``order_month, orders, gmv, rewritten`` per month."""
    changed = refresh_by_month(revenue, path)
    stored = read_table(revenue.sparkSession, path, revenue.schema)
    months = stored.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"), money(F.sum("gmv")).alias("gmv"))
    return months.withColumn("rewritten", _part("order_month").isin(changed))

