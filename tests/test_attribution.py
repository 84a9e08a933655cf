"""Visits before purchases, city names and price response, against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from marketlens.operators.attribution import visits_before
from marketlens.operators.cities import standardize_city_names
from marketlens.operators.pricing import price_elasticity_by_category
from marketlens.sources.versions import read_table

START = dt.datetime(2022, 1, 1)


def test_visits_in_the_look_back_match_a_plain_count(spark):
    rng = random.Random(5)
    when = lambda: START + dt.timedelta(days=rng.randrange(100), hours=rng.choice([0, 0, 7]))
    orders = [(f"o{i}", rng.choice("pppq"), when()) for i in range(200)]
    touches = [(rng.choice(["p", "p", "q", "r", None]), rng.choice(["a", "b", None]), rng.choice([when(), when(), None])) for _ in range(400)]
    touches.append(("p", "edge", orders[0][2] - dt.timedelta(days=30)))
    found = visits_before(
        spark.createDataFrame(orders, "order_id string, person string, purchased_at timestamp"),
        spark.createDataFrame(touches, "customer_unique_id string, channel string, touched_at timestamp"),
    )
    expected = Counter(
        (o, p, channel)
        for o, p, bought in orders
        for person, channel, at in set(touches)
        if person == p and channel and at and bought - dt.timedelta(days=30) <= at <= bought
    )
    assert {(r.order_id, r.person, r.channel): r.visits for r in found.collect()} == expected


def test_city_tables_keep_their_rows_and_agree_on_names(spark, tmp_path):
    names = ["São Paulo", "sao paulo", "SAO  PAULO ", "São Paulo", " são paulo", "São Paulo", "Santos", "  ", None]
    tables = {
        "customers": spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, customer_city string"),
        "sellers": spark.createDataFrame([(1, "SANTOS"), (1, "SANTOS")], "id int, seller_city string"),
        "geolocation": spark.createDataFrame([], "id int, geolocation_city string"),
    }
    standardize_city_names(tables, str(tmp_path))
    written = {t: sorted(map(tuple, read_table(spark, f"{tmp_path}/{t}").collect())) for t in tables}
    assert written["customers"] == [(i, "são paulo") for i in range(6)] + [(6, "santos"), (7, None), (8, None)]
    assert written["sellers"] == [(1, "santos")] * 2 and written["geolocation"] == []


def test_elasticity_is_found_whatever_the_level_of_a_product(spark):
    # Units follow price ** -2 within each product; the dear product also sells more.
    sales = [("cheap", 1, 1.0, 16), ("cheap", 2, 2.0, 4), ("dear", 1, 10.0, 64), ("dear", 3, 40.0, 4), ("once", 1, 3.0, 50)]
    items = [(f"o{month}", product, price) for product, month, price, units in sales for _ in range(units)]
    orders = [(f"o{m}", "delivered", dt.datetime(2022, m, 10)) for m in (1, 2, 3)]
    products = [("cheap", "c"), ("dear", "c"), ("once", None)]
    found = price_elasticity_by_category(
        spark.createDataFrame(items + [("o1", "cheap", None), ("o1", "cheap", 0.0), ("o9", "cheap", 5.0)], "order_id string, product_id string, price double"),
        spark.createDataFrame(orders * 2, "order_id string, order_status string, order_purchase_timestamp timestamp"),
        spark.createDataFrame(products, "product_id string, product_category_name string"),
    )
    got = {r.product_category_name: (r.product_months, r.elasticity) for r in found.collect()}
    assert got[None] == (1, None)
    assert got["c"][0] == 4 and math.isclose(got["c"][1], -2.0)
