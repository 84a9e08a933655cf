"""Anonymised tables keep their counts and agree with each other; all rows are made up for the test."""

from __future__ import annotations

import re

import pytest

from marketlens.operators.grains import check_mart_grains
from marketlens.plans.privacy import anonymize_inactive_customers, read_anonymized
from tests.fixtures import ts


def _tables(spark):
    customers = [("a1", "gone", 1, "x", "SP"), ("a2", "gone", 2, "y", "RJ"), ("b1", "left", 3, "x", "SP"), ("c1", "edge", 4, "x", "SP"), ("d1", "never", 5, "z", None)]
    orders = [("o1", "a1", "2021-03-01 12:00"), ("o2", "a2", "2021-04-01 12:00"), ("o3", "b1", "2021-04-01 12:00"), ("o4", "c1", "2021-06-02 12:00"), ("o5", "unknown", "2023-06-02 12:00")]
    reviews = [("r1", "o1", 5, "title", "words"), ("r1", "o1", 5, "title", "words"), ("r2", "o4", 1, None, "stays"), ("r3", "o9", 1, None, "stays")]
    touches = [(1, "gone", "a"), (2, "gone", None), (3, None, "a"), (4, "edge", "a"), (5, "stranger", "a")]
    return (
        spark.createDataFrame([(o, c, ts(t)) for o, c, t in orders], "order_id string, customer_id string, order_purchase_timestamp timestamp"),
        spark.createDataFrame(customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix long, customer_city string, customer_state string"),
        spark.createDataFrame(reviews, "review_id string, order_id string, review_score long, review_comment_title string, review_comment_message string"),
        spark.createDataFrame(touches, "touch_id long, customer_unique_id string, channel string"),
    )


def test_inactive_persons_lose_what_identifies_them(spark, scratch_dir):
    ids = []
    for _ in range(2):  # a rerun replaces all three tables
        written = {r.customer_id: r for r in anonymize_inactive_customers(*_tables(spark), scratch_dir).collect()}
        gone = written["a1"].customer_unique_id
        assert re.fullmatch("[0-9a-f]{32}", gone) and written["a2"].customer_unique_id == gone
        assert written["b1"].customer_unique_id not in (gone, "left")
        assert [tuple(written["a2"])[2:], tuple(written["c1"])] == [(None, None, "RJ", True), ("c1", "edge", 4, "x", "SP", False)]
        assert tuple(written["d1"]) == ("d1", "never", 5, "z", None, False)
        touches = {r.touch_id: r.customer_unique_id for r in read_anonymized(spark, scratch_dir, "marketing_touches").collect()}
        assert touches == {1: gone, 2: gone, 3: None, 4: "edge", 5: "stranger"}
        reviews = sorted((r.review_id, r.review_score, r.review_comment_title, r.review_comment_message) for r in read_anonymized(spark, scratch_dir, "order_reviews").collect())
        assert reviews == [("r1", 5, None, None), ("r1", 5, None, None), ("r2", 1, None, "stays"), ("r3", 1, None, "stays")]
        ids.append(gone)
    assert ids[0] != ids[1]  # nothing that outlives a run can produce its ids


def test_a_stop_leaves_the_tables_of_the_last_whole_run(spark, scratch_dir):
    orders, customers, reviews, touches = _tables(spark)
    before = sorted(anonymize_inactive_customers(orders, customers, reviews, touches, scratch_dir).collect())
    broken = touches.selectExpr("touch_id", "customer_unique_id", "if(touch_id > 0, raise_error('stop'), channel) AS channel")
    with pytest.raises(Exception, match="stop"):
        anonymize_inactive_customers(orders, customers, reviews, broken, scratch_dir)
    assert sorted(read_anonymized(spark, scratch_dir, "customers").collect()) == before


def test_a_missing_mart_does_not_keep_others_from_being_tested(spark, caplog):
    marts = {"good": "SELECT 1 AS k UNION ALL SELECT NULL", "repeated": "SELECT NULL AS k UNION ALL SELECT NULL", "empty": "SELECT 1 AS k WHERE false", "missing": "SELECT k FROM no_such_table"}
    found = check_mart_grains(spark, lambda name: spark.sql(marts[name]), {name: ("k",) for name in reversed(marts)})
    rows = {r.mart_name: tuple(r)[1:] for r in found.collect()}
    assert rows == {"good": (2, 2, 0, True), "repeated": (2, 1, 1, False), "empty": (0, 0, 0, True), "missing": (None, None, None, False)}
    assert "missing, repeated" in caplog.text
