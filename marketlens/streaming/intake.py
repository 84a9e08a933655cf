"""Stream aggregates over orders, reviews and payments as their files arrive.

Each job reads a table folder as a file stream. Order and review counts are kept in
Spark's state store, and the complete result table is rewritten after every
micro-batch. Payments may arrive before their orders or after them, so both wait in the
state store for each other. Progress and state live in the checkpoint location, so a job
stopped at any point resumes where it was: every file is counted exactly
once. The aggregates have no watermark, so a row arriving late (for an hour
or day that was already reported) is still counted in its own bucket; the
state holds one row per hour or day and status, which stays small however
much data flows through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import local_time, round_money, round_ratio
from marketlens.functions.calendar import LOCAL_ZONE
from marketlens.sources.publish import replace_table
from marketlens.sources.schemas import (
    ORDER_PAYMENTS_SCHEMA,
    ORDER_REVIEWS_SCHEMA,
    ORDERS_SCHEMA,
)
from marketlens.sources.versions import current_folders, read_table

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_table_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder, or a single Parquet file, read as a stream of arriving files.

    A stream source must be a folder; a single file is read through its
    folder with a filter on its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        reader = reader.option("pathGlobFilter", hadoop_path.getName())
        path = hadoop_path.getParent().toString()
    return reader.parquet(path)


def order_intake_hourly(orders: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Orders per local purchase hour and status (NULL status is a group)."""
    hour = F.date_trunc("hour", local_time(F.col("order_purchase_timestamp"), zone))
    return orders.groupBy(hour.alias("hour_start"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def review_scores_daily(reviews: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Reviews per local creation date with the mean score rounded to 2 decimals."""
    score = F.col("review_score")
    day = F.to_date(local_time(F.col("review_creation_date"), zone))
    return reviews.groupBy(day.alias("review_date")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(score).alias("scored"),
        round_ratio(F.sum(score), F.count(score), 2).alias("avg_score"),
        F.count_if(score == 1).alias("one_star"),
    )


def order_purchase_dates(orders: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Distinct (order_id, local purchase date) pairs of an orders table."""
    return orders.select(
        "order_id",
        F.to_date(local_time(F.col("order_purchase_timestamp"), zone)).alias("purchase_date"),
    ).distinct()


def payment_revenue_daily(payments: DataFrame, purchase_dates: DataFrame) -> DataFrame:
    """Matched payments and their value per order purchase date.

    Payments of unknown orders drop out of the inner join.
    """
    return (
        payments.select("order_id", round_money(F.col("payment_value")).alias("v"))
        .join(purchase_dates, "order_id")
        .groupBy("purchase_date")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("v").cast("decimal(18,2)").alias("paid_value"),
        )
    )


def start_complete_table(
    aggregate: DataFrame, output_path: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start ``aggregate``, rewriting the complete result at ``output_path`` per batch.

    Rewriting the whole (small) result makes a replayed batch harmless.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        replace_table(batch, output_path, keep=2)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_completion(
    aggregate: DataFrame, output_path: str, checkpoint_location: str
) -> DataFrame:
    """Process every file available now, then return the result table."""
    query = start_complete_table(aggregate, output_path, checkpoint_location)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_table(aggregate.sparkSession, output_path)


def stream_order_intake_hourly(
    spark: SparkSession, orders_path: str, output_path: str, checkpoint_location: str
) -> DataFrame:
    orders = read_table_stream(spark, orders_path, ORDERS_SCHEMA)
    return run_to_completion(order_intake_hourly(orders), output_path, checkpoint_location)


def stream_review_scores_daily(
    spark: SparkSession, reviews_path: str, output_path: str, checkpoint_location: str
) -> DataFrame:
    reviews = read_table_stream(spark, reviews_path, ORDER_REVIEWS_SCHEMA)
    return run_to_completion(review_scores_daily(reviews), output_path, checkpoint_location)


def _add_to_totals(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add a micro-batch of matched payments to the daily totals at ``path``, once however often it is replayed."""
    spark = batch.sparkSession
    found = batch.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("payments"), F.sum("v").cast("decimal(18,2)").alias("paid_value"))
    if current_folders(spark, path) is not None:
        before = read_table(spark, path)
        # The totals carry the number of the last batch in them, and both are switched as one.
        if before.where(F.col("batch") >= batch_id).head(1):
            # Counted already; the rows still have to pass, as that is what renews the state.
            batch.write.format("noop").mode("overwrite").save()
            return
        found = found.unionByName(before.drop("batch"))
    totals = found.groupBy("purchase_date").agg(F.sum("payments").alias("payments"), F.sum("paid_value").cast("decimal(18,2)").alias("paid_value"))
    replace_table(totals.withColumn("batch", F.lit(batch_id).cast("long")), path, keep=2)


def stream_payment_revenue_daily(
    spark: SparkSession,
    payments_path: str,
    orders_path: str,
    output_path: str,
    checkpoint_location: str,
) -> DataFrame:
    """Match the payments and orders that arrived since the last run, and add them to the daily totals.

    Either may come first. Spark keeps both by order id in its state store, so a payment
    waits there for its order, and a run reads new files only. The state lies on disk
    (RocksDB), as it grows with the orders. An order that stands with several purchase dates takes its
    payments on each of them.
    """
    payments = read_table_stream(spark, payments_path, ORDER_PAYMENTS_SCHEMA).select("order_id", round_money(F.col("payment_value")).alias("v"))
    dates = order_purchase_dates(read_table_stream(spark, orders_path, ORDERS_SCHEMA))
    totals = f"{checkpoint_location}/totals"
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (
            payments.join(dates, "order_id")
            .writeStream.option("checkpointLocation", f"{checkpoint_location}/matching")
            .foreachBatch(lambda batch, batch_id: _add_to_totals(batch, batch_id, totals))
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(_STATE_STORE, before)
    query.awaitTermination()
    columns = payment_revenue_daily(spark.createDataFrame([], payments.schema).withColumnRenamed("v", "payment_value"), spark.createDataFrame([], dates.schema))
    found = columns if current_folders(spark, totals) is None else read_table(spark, totals).drop("batch")
    return replace_table(found, output_path, keep=2)
