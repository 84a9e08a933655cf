"""CSV extracts read back exactly; bad files fail; loads replace tables."""

from __future__ import annotations

import os

import pytest

from fixtures import customer, hexid, order, ts, write_tables
from marketlens.sources import csv, ingest
from marketlens.sources.schemas import CUSTOMERS_SCHEMA, ORDER_REVIEWS_SCHEMA, ORDERS_SCHEMA
from marketlens.sources.tables import RawTables
from marketlens.sources.versions import read_table
from support import data_dir


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reviews_round_trip_byte_for_byte(spark, scratch_dir):
    # Made-up review texts with the awkward characters real exports carry.
    rows = [
        (hexid(1, "f"), hexid(1, "a"), 5, " Ótimo ", 'Chegou "rápido",\r\nRECOMENDO 😀  ',
         ts("2022-05-20 00:00"), ts("2022-05-21 10:00")),
        (hexid(2, "f"), hexid(2, "a"), None, None, " ", ts("2022-05-20 00:00"), None),
        (hexid(2, "f"), hexid(2, "a"), None, None, " ", ts("2022-05-20 00:00"), None),
        (hexid(3, "f"), hexid(3, "a"), 4, "", None, ts("2022-05-20 00:00"), None),
    ]
    reviews = spark.createDataFrame(rows, ORDER_REVIEWS_SCHEMA)
    path = os.path.join(scratch_dir, "order_reviews.csv")
    csv.write_csv(reviews, path)
    back = csv.read_reviews_multiline(spark, path)
    assert back.count() == 4
    assert _same_rows(back, reviews)


def test_real_reviews_round_trip(spark, scratch_dir):
    reviews = RawTables(spark, data_dir("sf0.001")).order_reviews
    path = os.path.join(scratch_dir, "order_reviews.csv")
    csv.write_csv(reviews, path)
    assert _same_rows(csv.read_reviews_multiline(spark, path), reviews)


def test_typed_read_fails_on_bad_field_and_bad_header(spark, scratch_dir):
    good = os.path.join(scratch_dir, "orders.csv")
    with open(good, "w") as f:
        f.write(",".join(f.name for f in ORDERS_SCHEMA.fields) + "\n")
        f.write("a1,c1,delivered,2022-05-10 15:00:00,,,,\n")
    assert csv.read_csv_typed(spark, good, ORDERS_SCHEMA).count() == 1
    # Deliberately malformed extracts, made up for the test.
    bad_field = os.path.join(scratch_dir, "bad_field.csv")
    with open(bad_field, "w") as f:
        f.write(",".join(f.name for f in ORDERS_SCHEMA.fields) + "\n")
        f.write("a1,c1,delivered,not a time,,,,\n")
    with pytest.raises(Exception):
        csv.read_csv_typed(spark, bad_field, ORDERS_SCHEMA).collect()
    bad_header = os.path.join(scratch_dir, "bad_header.csv")
    with open(bad_header, "w") as f:
        f.write("order_id,customer,order_status,a,b,c,d,e\n")
        f.write("a1,c1,delivered,2022-05-10 15:00:00,,,,\n")
    with pytest.raises(Exception):
        csv.read_csv_typed(spark, bad_header, ORDERS_SCHEMA).collect()


def test_inferred_read_turns_zip_into_integer(spark, scratch_dir):
    path = os.path.join(scratch_dir, "customers.csv")
    # A made-up account with a leading-zero ZIP and a trailing space in the city.
    with open(path, "w") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        f.write("c1,p1,01037,são paulo ,SP\n")
    row = csv.read_csv_inferred(spark, path).collect()[0]
    assert row.customer_zip_code_prefix == 1037
    assert row.customer_city == "são paulo "


def test_ingest_skips_missing_files_and_replaces_tables(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    os.makedirs(raw)
    write_tables(
        spark,
        raw,
        purchase_orders=[order(hexid(1, "a"), hexid(1, "c"))],
        customers=[customer(hexid(1, "c"), hexid(1, "p"))],
    )
    tables = RawTables(spark, raw)
    extracts = os.path.join(scratch_dir, "extracts")
    csv.write_csv(tables.purchase_orders, os.path.join(extracts, "purchase_orders.csv"))
    csv.write_csv(tables.customers, os.path.join(extracts, "customers.csv"))
    target = os.path.join(scratch_dir, "loaded")
    loaded = dict(ingest.ingest_raw_tables(spark, extracts, target, database="test_raw").collect())
    assert loaded == {"purchase_orders": 1, "customers": 1}
    # A second run with the customers extract missing keeps that table as it was.
    newer = os.path.join(scratch_dir, "newer-extracts")
    csv.write_csv(tables.purchase_orders.union(tables.purchase_orders), os.path.join(newer, "purchase_orders.csv"))
    again = dict(ingest.ingest_raw_tables(spark, newer, target, database="test_raw").collect())
    assert again == {"purchase_orders": 2}
    assert read_table(spark, os.path.join(target, "customers")).count() == 1
    assert spark.table("test_raw.purchase_orders").count() == 2
    assert set(CUSTOMERS_SCHEMA.fieldNames()) == set(spark.table("test_raw.customers").columns)


def test_marketing_spend_keeps_month_as_text(spark, scratch_dir):
    seed = RawTables(spark, data_dir("sf0.001")).marketing_spend
    loaded = ingest.load_marketing_spend(seed, os.path.join(scratch_dir, "seed"), database="test_seed")
    assert dict(loaded.dtypes)["month"] == "string"
    assert _same_rows(loaded, seed)


def test_marketing_spend_csv_reads_month_as_text(spark, scratch_dir):
    seed = RawTables(spark, data_dir("sf0.001")).marketing_spend
    path = os.path.join(scratch_dir, "marketing_spend.csv")
    csv.write_csv(seed, path)
    back = csv.read_marketing_spend(spark, path)
    assert dict(back.dtypes)["month"] == "string"
    assert _same_rows(back, seed)
