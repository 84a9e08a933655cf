"""Hand-worked cases on tiny made-up tables, in legacy and corrected form."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import (
    TRANSLATION,
    customer,
    hexid,
    item,
    order,
    payment,
    product,
    review,
    seller,
    ts,
    write_tables,
)
from marketlens import jobs


def rows_of(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is not None, v) for v in row))


def test_payment_flags_and_misspelt_card_type(spark, scratch_dir):
    o = hexid(1, "a")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[order(o, hexid(1, "c"))],
        customers=[customer(hexid(1, "c"), hexid(1, "p"))],
        order_payments=[payment(o, 1, "credit_card", 3, 80.0), payment(o, 2, "voucher", 1, 20.0)],
    )
    raw = jobs.int_orders_with_payments(spark, folder).collect()[0]
    assert raw.total_payment_value == Decimal("100.00")
    assert raw.max_payment_installments == 3
    assert raw.payment_type_count == 2
    assert raw.has_voucher is True and raw.has_credit_card is False
    fixed = jobs.int_orders_with_payments_corrected(spark, folder).collect()[0]
    assert fixed.has_credit_card is True


def test_order_without_anything(spark, scratch_dir):
    o = hexid(2, "a")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[order(o, hexid(2, "c"), status="created")],
        customers=[customer(hexid(2, "c"), hexid(2, "p"))],
    )
    row = jobs.fct_orders(spark, folder).collect()[0]
    assert row.total_payment_value is None and row.has_credit_card is None
    assert row.item_count is None
    assert row.review_count == 0 and row.has_review is False
    assert row.delivery_status == "unknown" and row.is_late_delivery is None


def test_late_order_with_two_items_in_one_category(spark, scratch_dir):
    o = hexid(4, "a")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[order(o, hexid(4, "c"), delivered="2022-05-25 12:00", estimate="2022-05-20 00:00")],
        customers=[customer(hexid(4, "c"), hexid(4, "p"))],
        order_items=[
            item(o, 1, hexid(1, "d"), hexid(1, "e"), 10.0, 2.0),
            item(o, 2, hexid(2, "d"), hexid(1, "e"), 30.0, 3.0),
        ],
        products=[product(hexid(1, "d")), product(hexid(2, "d"))],
        product_category_name_translation=TRANSLATION,
    )
    raw = jobs.fct_category_performance(spark, folder).collect()[0]
    assert (raw.late_delivery_count, raw.late_delivery_rate) == (2, 2.0)
    fixed = jobs.fct_category_performance_corrected(spark, folder).collect()[0]
    assert (fixed.late_delivery_count, fixed.late_delivery_rate) == (1, 1.0)


def test_late_order_with_two_sellers_has_no_single_seller_measures(spark, scratch_dir):
    o = hexid(5, "a")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[order(o, hexid(5, "c"), delivered="2022-05-25 12:00", estimate="2022-05-20 00:00")],
        customers=[customer(hexid(5, "c"), hexid(5, "p"))],
        order_items=[
            item(o, 1, hexid(1, "d"), hexid(1, "e"), 10.0, 2.0),
            item(o, 2, hexid(2, "d"), hexid(2, "e"), 30.0, 3.0),
        ],
        sellers=[seller(hexid(1, "e")), seller(hexid(2, "e"))],
    )
    for row in jobs.fct_seller_performance(spark, folder).collect():
        assert row.late_delivery_count == 0
        assert row.late_delivery_rate is None
        assert row.avg_delivery_days is None and row.avg_review_score is None


def test_order_with_two_reviews_counts_twice_unless_corrected(spark, scratch_dir):
    o = hexid(6, "a")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[order(o, hexid(6, "c"))],
        customers=[customer(hexid(6, "c"), hexid(6, "p"))],
        order_payments=[payment(o, 1, "boleto", 1, 100.0)],
        order_reviews=[review(hexid(1, "f"), o, 5), review(hexid(2, "f"), o, 2)],
    )
    raw = jobs.int_customers_with_orders(spark, folder).collect()[0]
    assert (raw.order_count, raw.total_spend, raw.is_repeat_customer) == (2, Decimal("200.00"), True)
    assert raw.avg_review_score == 3.5
    fixed = jobs.int_customers_with_orders_corrected(spark, folder).collect()[0]
    assert (fixed.order_count, fixed.total_spend, fixed.is_repeat_customer) == (1, Decimal("100.00"), False)
    assert fixed.avg_review_score == 3.5


def test_person_with_two_addresses_multiplies_rows(spark, scratch_dir):
    person = hexid(7, "p")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[order(hexid(71, "a"), hexid(71, "c")), order(hexid(72, "a"), hexid(72, "c"), purchase="2022-06-10 15:00")],
        customers=[customer(hexid(71, "c"), person, city="santos"), customer(hexid(72, "c"), person, city="campinas")],
        order_payments=[payment(hexid(71, "a"), 1, "boleto", 1, 10.0), payment(hexid(72, "a"), 1, "boleto", 1, 20.0)],
    )
    counts = {
        name: getattr(jobs, name)(spark, folder).count()
        for name in ("int_customers_with_orders", "fct_customer_orders", "dim_customers", "fct_customer_features")
    }
    assert counts == {
        "int_customers_with_orders": 2,
        "fct_customer_orders": 4,
        "dim_customers": 4,
        "fct_customer_features": 16,
    }
    for name in ("int_customers_with_orders", "fct_customer_orders", "dim_customers", "fct_customer_features"):
        assert getattr(jobs, f"{name}_corrected")(spark, folder).count() == 1
    address = jobs.int_customers_with_orders_corrected(spark, folder).collect()[0]
    assert address.customer_city == "campinas"  # the latest order's address


def _four_buyers(spark, folder, spends=(10.0, 20.0, 30.0, 40.0)):
    # Last purchases 30, 20, 10 and 0 days before the latest one.
    days = ["2022-05-01 15:00", "2022-05-11 15:00", "2022-05-21 15:00", "2022-05-31 15:00"]
    orders, customers, payments = [], [], []
    for i, (day, spend) in enumerate(zip(days, spends)):
        o, c = hexid(80 + i, "a"), hexid(80 + i, "c")
        orders.append(order(o, c, purchase=day))
        customers.append(customer(c, hexid(80 + i, "p")))
        if spend is not None:
            payments.append(payment(o, 1, "boleto", 1, spend))
    return write_tables(spark, folder, purchase_orders=orders, customers=customers, order_payments=payments)


def test_recency_scores_are_inverted_unless_corrected(spark, scratch_dir):
    folder = _four_buyers(spark, scratch_dir)
    raw = rows_of(jobs.fct_customer_orders(spark, folder), "recency_days", "recency_score")
    assert raw == [(0, 1), (10, 2), (20, 3), (30, 4)]
    fixed = rows_of(jobs.fct_customer_orders_corrected(spark, folder), "recency_days", "recency_score")
    assert fixed == [(0, 4), (10, 3), (20, 2), (30, 1)]


def test_null_spend_sorts_first(spark, scratch_dir):
    days = ["2022-05-01 15:00", "2022-05-02 15:00", "2022-05-03 15:00", "2022-05-04 15:00", "2022-05-05 15:00"]
    spends = [None, 10.0, 20.0, 30.0, 40.0]
    orders, customers, payments = [], [], []
    for i, (day, spend) in enumerate(zip(days, spends)):
        o, c = hexid(90 + i, "a"), hexid(90 + i, "c")
        orders.append(order(o, c, purchase=day))
        customers.append(customer(c, hexid(90 + i, "p")))
        if spend is not None:
            payments.append(payment(o, 1, "boleto", 1, spend))
    folder = write_tables(spark, scratch_dir, purchase_orders=orders, customers=customers, order_payments=payments)
    scores = rows_of(jobs.fct_customer_orders(spark, folder), "total_spend", "monetary_score")
    assert [s for _, s in scores] == [1, 1, 2, 3, 4]


def test_segment_rules_over_all_score_triples(spark):
    from pyspark.sql import functions as F

    from marketlens.operators.customers import segment

    triples = spark.createDataFrame(
        [(r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)],
        "recency_score long, frequency_score long, monetary_score long",
    )
    raw = dict(triples.groupBy(segment(False).alias("s")).count().collect())
    assert raw == {
        "champions": 1, "loyal": 15, "potential_loyalist": 16, "promising": 4, "new_customer": 4,
        "needs_attention": 5, "frequent_low_spender": 6, "lost": 1, "hibernating": 12,
    }
    fixed = dict(triples.groupBy(segment(True).alias("s")).count().collect())
    assert (fixed["loyal"], fixed["cant_lose_them"], fixed["at_risk"]) == (7, 4, 4)
    assert sum(fixed.values()) == 64
    nulls = spark.createDataFrame([(None, None, None)], "recency_score long, frequency_score long, monetary_score long")
    assert nulls.select(segment(False)).first()[0] == "other"
    assert triples.where(F.lit(True)).count() == 64


def test_acquisition_cost_counts_first_day_orders(spark, scratch_dir):
    c, person = hexid(11, "c"), hexid(11, "p")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[
            order(hexid(111, "a"), c, purchase="2022-05-10 13:00"),
            order(hexid(112, "a"), c, purchase="2022-05-10 18:00"),
        ],
        customers=[customer(c, person)],
        order_payments=[payment(hexid(111, "a"), 1, "boleto", 1, 100.0), payment(hexid(112, "a"), 1, "boleto", 1, 50.0)],
        marketing_spend=[("2022-05", "social_media", 30000), ("2022-05", "paid_search", 7000)],
    )
    raw = jobs.fct_cac_payback(spark, folder).collect()[0]
    assert (raw.new_customer_count, raw.avg_first_order_value) == (2, Decimal("75.00"))
    assert (raw.cac_brl, raw.cac_payback_months) == (Decimal("18500.00"), 246.67)
    fixed = jobs.fct_cac_payback_corrected(spark, folder).collect()[0]
    assert (fixed.new_customer_count, fixed.avg_first_order_value) == (1, Decimal("100.00"))
    assert (fixed.cac_brl, fixed.cac_payback_months) == (Decimal("37000.00"), 370.0)


def test_cohort_without_spend_gets_nulls(spark, scratch_dir):
    c = hexid(12, "c")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[order(hexid(12, "a"), c)],
        customers=[customer(c, hexid(12, "p"))],
        order_payments=[payment(hexid(12, "a"), 1, "boleto", 1, 10.0)],
    )
    row = jobs.fct_cac_payback(spark, folder).collect()[0]
    assert row.total_spend_brl is None and row.cac_brl is None and row.cac_payback_months is None


def test_new_year_purchase_in_local_time(spark, scratch_dir):
    c = hexid(13, "c")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[order(hexid(13, "a"), c, purchase="2018-01-01 00:00")],
        customers=[customer(c, hexid(13, "p"))],
    )
    rev = jobs.fct_revenue(spark, folder).collect()[0]
    assert (rev.order_date, rev.order_week) == (dt.date(2017, 12, 31), dt.date(2017, 12, 31))
    assert (rev.order_quarter, rev.order_year) == (dt.date(2017, 10, 1), 2017)
    staged = jobs.stg_orders(spark, folder).collect()[0]
    assert staged.order_purchase_timestamp == dt.datetime(2017, 12, 31, 22, 0)


def test_delay_counts_midnights_in_local_time(spark, scratch_dir):
    c = hexid(14, "c")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[order(hexid(14, "a"), c, purchase="2018-07-01 12:00",
                               delivered="2018-07-10 15:00", estimate="2018-07-10 00:00")],
        customers=[customer(c, hexid(14, "p"))],
    )
    row = jobs.fct_orders(spark, folder).collect()[0]
    assert (row.delivery_delay_days, row.delivery_status, row.is_late_delivery) == (1, "late", True)


def test_product_review_features_average_monthly_values(spark, scratch_dir):
    pid = hexid(15, "d")
    orders, customers, items, reviews = [], [], [], []
    for i, (day, score) in enumerate([("2022-01-10 15:00", 5), ("2022-01-11 15:00", 5), ("2022-01-12 15:00", 5), ("2022-02-10 15:00", 1)]):
        o, c = hexid(150 + i, "a"), hexid(150 + i, "c")
        orders.append(order(o, c, purchase=day, delivered="2022-03-01 12:00", estimate="2022-03-05 00:00"))
        customers.append(customer(c, hexid(150 + i, "p")))
        items.append(item(o, 1, pid, hexid(1, "e"), 10.0, 1.0))
        reviews.append(review(hexid(150 + i, "f"), o, score))
    folder = write_tables(
        spark, scratch_dir, purchase_orders=orders, customers=customers, order_items=items,
        order_reviews=reviews, products=[product(pid), product(hexid(16, "d"))],
        product_category_name_translation=TRANSLATION,
    )
    rows = {r.product_id: r for r in jobs.fct_product_features(spark, folder).collect()}
    sold = rows[pid]
    assert (sold.total_reviews, sold.avg_review_score, sold.avg_positive_review_rate) == (4, 3.0, 0.5)
    unsold = rows[hexid(16, "d")]
    assert unsold.total_orders is None and unsold.total_revenue is None
    assert (unsold.total_reviews, unsold.positive_review_count, unsold.negative_review_count) == (0, 0, 0)
    assert unsold.avg_review_score is None


def test_two_units_of_one_product_left_out_of_product_reviews(spark, scratch_dir):
    o, c, pid = hexid(16, "a"), hexid(16, "c"), hexid(17, "d")
    folder = write_tables(
        spark,
        scratch_dir,
        purchase_orders=[order(o, c)],
        customers=[customer(c, hexid(16, "p"))],
        order_items=[item(o, 1, pid, hexid(1, "e"), 10.0, 1.0), item(o, 2, pid, hexid(1, "e"), 10.0, 1.0)],
        order_reviews=[review(hexid(16, "f"), o, 4)],
        products=[product(pid)],
        product_category_name_translation=TRANSLATION,
    )
    assert jobs.fct_order_reviews(spark, folder).count() == 1
    assert jobs.fct_product_reviews(spark, folder).count() == 0


def test_order_of_unknown_account(spark, scratch_dir):
    o = hexid(18, "a")
    folder = write_tables(spark, scratch_dir, purchase_orders=[order(o, hexid(99, "c"))])
    row = jobs.fct_orders(spark, folder).collect()[0]
    assert row.customer_id is None
    assert [r.customer_segment for r in jobs.dim_customers(spark, folder).collect()] == ["other"]
    broken = jobs.check_relationships(spark, folder).collect()
    assert [(r.table_name, r.key_value) for r in broken] == [("purchase_orders", hexid(99, "c"))]


@pytest.mark.parametrize(
    "latest, status", [("2023-09-12 00:00", "pass"), ("2023-09-05 00:00", "warn"), ("2023-08-06 00:00", "error")]
)
def test_freshness_grades(spark, scratch_dir, latest, status):
    folder = write_tables(spark, scratch_dir, purchase_orders=[order(hexid(20, "a"), None, purchase=latest)])
    row = jobs.check_source_freshness(spark, folder, as_of=ts("2023-09-15 00:00")).collect()[0]
    assert row.status == status
