"""Failed loads leave old tables whole; forecasts don't decide which order state is latest."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans.maintenance import latest_order_state
from marketlens.sources import publish
from marketlens.sources.csv import read_csv_typed, write_csv
from marketlens.sources.ingest import ExtractError, ingest_raw_tables
from marketlens.sources.publish import replace_table
from marketlens.sources.tables import RawTables
from marketlens.sources.versions import read_table
from tests.support import data_dir


def test_failed_write_keeps_the_old_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "mart")
    replace_table(spark.range(5), path)
    broken = spark.range(9).select(F.when(F.col("id") == 7, F.raise_error(F.lit("bad row"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="bad row"):
        replace_table(broken, path)
    assert read_table(spark, path).count() == 5


@pytest.mark.parametrize("stage", ["switch", "_rename_table"])
def test_stop_during_a_replacement_leaves_a_whole_table(spark, scratch_dir, monkeypatch, stage):
    path = os.path.join(scratch_dir, "mart")
    publish.ensure_namespace(spark, "stopped_marts", scratch_dir)
    replace_table(spark.range(5), path, "mart", "stopped_marts")

    def stop(*_args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(publish, stage, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            replace_table(spark.range(9), path, "mart", "stopped_marts")
    assert spark.table("stopped_marts.mart").count() == 5
    assert read_table(spark, path).count() in (5, 9)
    replace_table(spark.range(9), path, "mart", "stopped_marts")
    assert spark.table("stopped_marts.mart").count() == read_table(spark, path).count() == 9


def test_reader_of_the_old_version_can_finish(spark, scratch_dir):
    path = os.path.join(scratch_dir, "mart")
    replace_table(spark.range(5), path)
    begun = read_table(spark, path)
    replace_table(begun.where("id > 2"), path)
    assert (begun.count(), read_table(spark, path).count()) == (5, 2)


def test_catalog_table_takes_new_columns_and_buckets(spark, scratch_dir):
    path = os.path.join(scratch_dir, "it's a mart")
    publish.ensure_namespace(spark, "changed_marts", scratch_dir)
    replace_table(spark.range(5), path, "mart", "changed_marts")
    replace_table(spark.range(6).selectExpr("id", "id * 2 as twice"), path, "mart", "changed_marts", bucket_by="id", buckets=2)
    assert spark.table("changed_marts.mart").agg(F.sum("twice")).first()[0] == 30
    assert [r.tableName for r in spark.sql("SHOW TABLES IN changed_marts").where("not isTemporary").collect()] == ["mart"]


def test_malformed_extract_ends_a_load_and_keeps_old_tables(spark, scratch_dir):
    tables = jobs.raw_tables(spark, data_dir("sf0.001"))
    first, second, target = (os.path.join(scratch_dir, name) for name in ("first", "second", "target"))
    for name in ("order_items", "products", "sellers"):
        write_csv(tables[name], f"{first}/{name}.csv")
        write_csv(tables[name].union(tables[name]), f"{second}/{name}.csv")
    # A deliberately malformed row, made up for the test.
    header = ",".join(tables["products"].columns)
    with open(f"{second}/products.csv/bad.csv", "w") as f:
        f.write(f"{header}\np1,toys,1,1,1,heavy,1,1,1\n")
    ingest_raw_tables(spark, first, target, database="delivered")
    with pytest.raises(ExtractError) as failure:
        ingest_raw_tables(spark, second, target, database="delivered")
    assert failure.value.table == "products"
    loaded = RawTables(spark, target, "{folder}/{name}")
    for name, times in (("order_items", 2), ("products", 1), ("sellers", 1)):
        assert loaded.read(name).count() == spark.table(f"delivered.{name}").count() == times * tables[name].count()
    write_csv(tables["products"].union(tables["products"]), f"{second}/products.csv")
    ingest_raw_tables(spark, second, target, database="delivered")
    for name in ("order_items", "products", "sellers"):
        assert loaded.read(name).count() == spark.table(f"delivered.{name}").count() == 2 * tables[name].count()


def test_malformed_row_fails_the_read_whatever_is_selected(spark, scratch_dir):
    # A deliberately malformed extract, made up for the test.
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w") as f:
        f.write("name,number\na,1\nb,not a number\n")
    with pytest.raises(Exception):
        read_csv_typed(spark, path, spark.createDataFrame([], "name string, number int").schema).select("name").count()


def test_moved_estimate_does_not_hide_a_delivery(spark):
    day = lambda n: dt.datetime(2022, 6, n)
    columns = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, order_approved_at timestamp, order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp"
    rows = [("o", "c", "shipped", day(1), day(1), day(2), None, day(10)), ("o", "c", "delivered", day(1), day(1), day(2), day(4), day(5))]
    assert latest_order_state(spark.createDataFrame(rows, columns)).first().order_status == "delivered"
