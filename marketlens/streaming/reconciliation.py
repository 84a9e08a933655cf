"""Payments against order totals, while orders, items and payments arrive bit by bit."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import money, round_money
from marketlens.session import remove_output
from marketlens.sources.publish import replace_table
from marketlens.sources.schemas import ORDER_ITEMS_SCHEMA, ORDER_PAYMENTS_SCHEMA, ORDERS_SCHEMA
from marketlens.sources.versions import current_folders, new_version, read_table, switch
from marketlens.streaming.intake import read_table_stream

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, for state that grows with the data."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def order_sums(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_id, known_order, order_value, paid_value`` of every order id in any of the three tables.

    Each row adds to its order's sums by itself, so rows may arrive in any order. An item
    without price or freight adds nothing.
    """
    none = F.lit(None).cast("decimal(18,2)")
    item_value = money(round_money(F.col("price")) + round_money(F.col("freight_value")))
    rows = (
        orders.select("order_id", F.lit(True).alias("known"), none.alias("ordered"), none.alias("paid"))
        .unionByName(items.select("order_id", F.lit(False).alias("known"), item_value.alias("ordered"), none.alias("paid")))
        .unionByName(payments.select("order_id", F.lit(False).alias("known"), none.alias("ordered"), round_money(F.col("payment_value")).alias("paid")))
    )
    return rows.groupBy("order_id").agg(
        F.max("known").alias("known_order"), money(F.sum("ordered")).alias("order_value"), money(F.sum("paid")).alias("paid_value")
    )


def payment_states(sums: DataFrame) -> DataFrame:
    """Balance of each order, and whether it is settled."""
    paid = F.col("paid_value")
    balance = money(F.coalesce(paid, F.lit(0)) - F.coalesce("order_value", F.lit(0)))
    state = (
        F.when(~F.col("known_order"), "unknown_order")
        .when(paid.isNull(), "unpaid")
        .when(balance < 0, "underpaid")
        .when(balance > 0, "overpaid")
        .otherwise("settled")
    )
    return sums.select("order_id", "known_order", "order_value", "paid_value", balance.alias("balance"), state.alias("state"))


def latest_sums(changes: DataFrame) -> DataFrame:
    """The sums of each order as of its last change.

    A batch that was stored twice after a stop holds equal rows, so it counts once.
    """
    newest = F.max_by(F.struct("known_order", "order_value", "paid_value"), "batch")
    return changes.groupBy("order_id").agg(newest.alias("sums"), F.max("batch").alias("batch")).select("order_id", "sums.*", "batch")


def _store_changes(batch: DataFrame, batch_id: int, path: str, most_folders: int) -> None:
    """Add the orders that a micro-batch changed to the table at ``path``."""
    spark = batch.sparkSession
    folder = new_version()
    try:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(f"{path}/{folder}")
    except Exception:
        remove_output(spark, f"{path}/{folder}")
        raise
    switch(spark, path, [*(current_folders(spark, path) or []), folder])
    if len(current_folders(spark, path)) > most_folders:
        replace_table(latest_sums(read_table(spark, path)), path, keep=2)


def stream_payment_reconciliation(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    payments_path: str,
    output_path: str,
    checkpoint_location: str,
    most_folders: int = 20,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in the files that arrived since the last run, and return the state of every order.

    Spark's state store holds the sums of each order for good, so a payment waits for its order however
    late that comes, and a run reads new files only. A micro-batch stores just the orders that
    it changed; once these changes lie in more than ``most_folders`` folders they are
    merged into one row per order. A run that stops anywhere goes on from its
    checkpoint, and a batch that it repeats replaces its own rows.
    """
    streams = [
        read_table_stream(spark, path, schema, max_files_per_trigger)
        for path, schema in ((orders_path, ORDERS_SCHEMA), (items_path, ORDER_ITEMS_SCHEMA), (payments_path, ORDER_PAYMENTS_SCHEMA))
    ]
    sums = order_sums(*streams)
    changes = f"{checkpoint_location}/changes"
    with state_on_disk(spark):
        query = (
            sums.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint_location}/sums")
            .foreachBatch(lambda batch, batch_id: _store_changes(batch, batch_id, changes, most_folders))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    if current_folders(spark, changes) is None:
        found = spark.createDataFrame([], sums.schema)
    else:
        found = latest_sums(read_table(spark, changes)).drop("batch")
    return replace_table(payment_states(found), output_path, keep=2)
