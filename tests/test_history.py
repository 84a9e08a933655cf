"""Address periods, visits before purchases, snapshots and baskets, against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import groupby

from marketlens import jobs
from marketlens.operators.customers import customer_address_history
from marketlens.operators.marketing import latest_touch
from tests.fixtures import customer, hexid, order, payment, review, write_tables

START = dt.datetime(2022, 1, 1)


def test_address_periods_match_a_plain_walk(spark):
    rng = random.Random(7)
    accounts = [(f"a{i:03d}", rng.choice(["p", "p", "q", "r"]), rng.choice([None, "1", "1", "1", "2"])) for i in range(400)]
    orders = [(f"o{rng.randrange(300)}", rng.choice(accounts)[0], START + dt.timedelta(hours=8 * rng.randrange(900))) for _ in range(600)]
    orders += orders[:50] + [("o1", "unknown", START), ("o2", None, START)]
    got = customer_address_history(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame(accounts, "customer_id string, customer_unique_id string, customer_zip_code_prefix string"),
    )
    known, expected = {a: (p, z) for a, p, z in accounts}, []
    at = defaultdict(dict)
    for oid, account, time in orders:
        if account in known:
            person, zip_code = known[account]
            at[person][time] = max(at[person].get(time, ("", "", None)), (oid, account, zip_code), key=lambda x: x[:2])
    for person, times in at.items():
        line = [(t, x[2]) for t, x in sorted(times.items())]
        runs = [(z, next(part)[0]) for z, part in groupby(line, key=lambda x: x[1])]
        for (z, begin), (_, end) in zip(runs, [*runs[1:], (None, None)]):
            expected.append((person, z, begin, end, end is None))
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_latest_touch_takes_the_visit_at_or_before_the_purchase(spark):
    day = lambda n: dt.datetime(2022, 6, n)
    buyers = spark.createDataFrame([("p", day(5)), ("q", day(5)), ("r", day(5))], "person string, purchased_at timestamp")
    touches = [(1, "p", "early", day(4)), (2, "p", "tie", day(5)), (3, "p", "last", day(5)), (4, "p", "late", day(6)), (5, "p", None, day(5)), (6, "q", "late", day(6)), (7, None, "x", day(1))]
    found = latest_touch(buyers, spark.createDataFrame(touches, "touch_id long, customer_unique_id string, channel string, touched_at timestamp"))
    assert {r.person: r.channel for r in found.collect()} == {"p": "last", "q": None, "r": None}


def test_snapshot_does_not_see_what_came_later(spark, tmp_path):
    a, b, c = hexid(1, "c"), hexid(2, "c"), hexid(3, "c")
    past = dict(
        customers=[customer(a, "person"), customer(b, "person"), customer(c, "newcomer")],
        purchase_orders=[order("o1", a, purchase="2023-01-10 12:00", delivered="2023-02-20 12:00", estimate="2023-02-01 00:00")],
        order_payments=[payment("o1", 1, "voucher", 1, 10.005), payment("o1", 2, "voucher", 1, 5.0)],
        order_reviews=[review("r1", "o1", 2, answered="2023-02-21 10:00")],
    )
    later = {name: list(rows) for name, rows in past.items()}
    later["purchase_orders"] += [order("o2", b, purchase="2023-04-01 12:00"), order("o3", c, purchase="2023-04-01 12:00")]
    later["order_payments"] += [payment("o2", 1, "voucher", 1, 99.0)]
    later["order_reviews"] += [review("r2", "o1", 5, answered="2023-03-02 10:00")]
    found = []
    for name, tables in (("past", past), ("later", later)):
        (tmp_path / name).mkdir()
        folder = write_tables(spark, str(tmp_path / name), **tables)
        found.append([r.asDict() for r in jobs.customer_churn_snapshot(spark, folder).collect()])
    assert len(found[0]) == len(found[1]) == 1
    assert found[1][0] == found[0][0] | {"bought_again": True}
    assert (found[0][0]["late_delivery_count"], found[0][0]["avg_review_score"], float(found[0][0]["total_spend"])) == (1, 2.0, 15.01)
