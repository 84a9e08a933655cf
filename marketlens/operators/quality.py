"""Source checks: keys, required values, relationships, accepted values, freshness.

Each check returns the violations as a DataFrame; an empty result passes.
Key checks count per key value first, so a value repeated on a large share
of rows costs one aggregated row before any join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight order statuses and five payment types the extracts may carry.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Declared checks of the raw tables: (table, column) pairs per check kind.
UNIQUE_KEYS = (
    ("purchase_orders", "order_id"),
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
)
NOT_NULL = (
    ("purchase_orders", "order_id"),
    ("purchase_orders", "customer_id"),
    ("purchase_orders", "order_status"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "price"),
    ("order_items", "seller_id"),
    ("order_payments", "order_id"),
    ("order_payments", "payment_value"),
    ("order_reviews", "order_id"),
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
)
# (child table, child column, parent table, parent column)
RELATIONSHIPS = (
    ("purchase_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "purchase_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "purchase_orders", "order_id"),
    ("order_reviews", "order_id", "purchase_orders", "order_id"),
)
ACCEPTED_VALUES = (
    ("purchase_orders", "order_status", ORDER_STATUSES),
    ("order_payments", "payment_type", PAYMENT_TYPES),
)


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique(df: DataFrame, column: str, table: str) -> DataFrame:
    """Non-NULL values of ``column`` on more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "key_value",
            "occurrences",
        )
    )


def check_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """NULL count of each column, all columns of a table in one scan."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
    )
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return counts.selectExpr(
        f"stack({len(columns)}, {pairs}) as (column_name, null_rows)"
    ).select(F.lit(table).alias("table_name"), "column_name", "null_rows")


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, table: str
) -> DataFrame:
    """Non-NULL child key values with no parent row, with the child rows carrying them."""
    keys = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_column).alias("key"))
    return keys.join(parents, "key", "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("key").cast("string").alias("key_value"),
        "rows",
    )


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str], table: str
) -> DataFrame:
    """Values outside ``values`` (exact, case-sensitive; NULL passes), with row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "bad_value",
            "rows",
        )
    )


def check_freshness(
    df: DataFrame,
    column: str,
    as_of: dt.datetime,
    warn_after: dt.timedelta = dt.timedelta(days=7),
    error_after: dt.timedelta = dt.timedelta(days=30),
) -> DataFrame:
    """Age of the latest ``column`` value at ``as_of``, graded pass, warn or error.

    ``as_of`` is passed in rather than read from the clock, so results repeat.
    A naive ``as_of`` is taken as UTC.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    as_of_epoch = int(as_of.timestamp())
    latest = df.agg(F.max(column).alias("max_loaded_at"))
    age = F.lit(as_of_epoch) - F.unix_seconds(F.col("max_loaded_at"))
    return latest.select(
        "max_loaded_at",
        F.timestamp_seconds(F.lit(as_of_epoch)).alias("as_of"),
        age.alias("age_seconds"),
        F.when(age > int(error_after.total_seconds()), "error")
        .when(age > int(warn_after.total_seconds()), "warn")
        .otherwise("pass")
        .alias("status"),
    )


def unique_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All declared unique-key violations."""
    return _union_all(check_unique(tables[t], c, t) for t, c in UNIQUE_KEYS)


def not_null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of all declared not-null columns, one scan per table."""
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL:
        by_table.setdefault(t, []).append(c)
    return _union_all(check_not_null(tables[t], cols, t) for t, cols in by_table.items())


def relationship_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All child keys without a parent, for the declared relationships."""
    return _union_all(
        check_relationships(tables[ct], cc, tables[pt], pc, ct)
        for ct, cc, pt, pc in RELATIONSHIPS
    )


def accepted_values_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All values outside the accepted lists."""
    return _union_all(
        check_accepted_values(tables[t], c, vals, t) for t, c, vals in ACCEPTED_VALUES
    )


def declared_checks(spark: SparkSession) -> DataFrame:
    """The 25 declared checks as rows of (table_name, column_name, check_name)."""
    rows = (
        [(t, c, "unique") for t, c in UNIQUE_KEYS]
        + [(t, c, "not_null") for t, c in NOT_NULL]
        + [(ct, cc, "relationships") for ct, cc, _, _ in RELATIONSHIPS]
        + [(t, c, "accepted_values") for t, c, _ in ACCEPTED_VALUES]
    )
    return spark.createDataFrame(rows, "table_name string, column_name string, check_name string")


def source_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared check with its failure count and pass/fail status.

    Failures are: repeated key values (unique), NULL rows (not_null), child
    rows whose key has no parent (relationships) and distinct bad values
    (accepted_values).
    """
    spark = next(iter(tables.values())).sparkSession
    keys = ["table_name", "column_name"]
    failures = _union_all(
        [
            unique_key_report(tables)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("failures"))
            .withColumn("check_name", F.lit("unique")),
            not_null_report(tables)
            .withColumnRenamed("null_rows", "failures")
            .withColumn("check_name", F.lit("not_null")),
            relationship_report(tables)
            .groupBy(*keys)
            .agg(F.sum("rows").alias("failures"))
            .withColumn("check_name", F.lit("relationships")),
            accepted_values_report(tables)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("failures"))
            .withColumn("check_name", F.lit("accepted_values")),
        ]
    )
    report = declared_checks(spark).join(
        F.broadcast(failures), [*keys, "check_name"], "left"
    )
    fails = F.coalesce(F.col("failures").cast("long"), F.lit(0).cast("long"))
    return report.select(
        *keys,
        "check_name",
        fails.alias("failures"),
        F.when(fails == 0, "pass").otherwise("fail").alias("status"),
    )
