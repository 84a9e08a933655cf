"""Source checks find each planted fault and pass clean tables."""

from __future__ import annotations

from fixtures import customer, hexid, item, order, payment, product, review, seller, write_tables
from marketlens import jobs


def _clean_tables():
    return dict(
        purchase_orders=[order(hexid(1, "a"), hexid(1, "c")), order(hexid(2, "a"), hexid(2, "c"))],
        customers=[customer(hexid(1, "c"), hexid(1, "p")), customer(hexid(2, "c"), hexid(2, "p"))],
        order_items=[item(hexid(1, "a"), 1, hexid(1, "d"), hexid(1, "e"), 10.0, 1.0)],
        order_payments=[payment(hexid(1, "a"), 1, "credit_card", 1, 11.0)],
        order_reviews=[review(hexid(1, "f"), hexid(1, "a"), 5)],
        products=[product(hexid(1, "d"))],
        sellers=[seller(hexid(1, "e"))],
    )


def test_clean_tables_pass_every_check(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, **_clean_tables())
    report = jobs.source_quality_report(spark, folder).collect()
    assert len(report) == 25
    assert {r.status for r in report} == {"pass"}
    for name in ("check_unique_keys", "check_relationships", "check_accepted_values"):
        assert getattr(jobs, name)(spark, folder).count() == 0
    assert {r.null_rows for r in jobs.check_not_null(spark, folder).collect()} == {0}


def test_planted_faults_are_found(spark, scratch_dir):
    tables = _clean_tables()
    # Faults made up for the test, one per kind of check.
    tables["purchase_orders"] += [
        order(hexid(1, "a"), hexid(1, "c")),  # repeated order id
        order(hexid(3, "a"), None, status="Delivered"),  # null account, unknown status
        order(hexid(4, "a"), hexid(9, "c"), status=None),  # unknown account, null status
    ]
    tables["order_items"] += [item(hexid(8, "a"), 1, hexid(8, "d"), hexid(8, "e"), None, 1.0)]
    tables["order_payments"] += [payment(hexid(1, "a"), 2, "pix", 1, None)]
    folder = write_tables(spark, scratch_dir, **tables)
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in jobs.source_quality_report(spark, folder).collect()}
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        ("purchase_orders", "order_id", "unique"): 1,
        ("purchase_orders", "customer_id", "not_null"): 1,
        ("purchase_orders", "order_status", "not_null"): 1,
        ("purchase_orders", "customer_id", "relationships"): 1,
        ("purchase_orders", "order_status", "accepted_values"): 1,
        ("order_items", "price", "not_null"): 1,
        ("order_items", "order_id", "relationships"): 1,
        ("order_items", "product_id", "relationships"): 1,
        ("order_items", "seller_id", "relationships"): 1,
        ("order_payments", "payment_value", "not_null"): 1,
        ("order_payments", "payment_type", "accepted_values"): 1,
    }
    bad = {(r.column_name, r.bad_value): r.rows for r in jobs.check_accepted_values(spark, folder).collect()}
    assert bad == {("order_status", "Delivered"): 1, ("payment_type", "pix"): 1}
    repeated = jobs.check_unique_keys(spark, folder).collect()
    assert [(r.key_value, r.occurrences) for r in repeated] == [(hexid(1, "a"), 2)]
