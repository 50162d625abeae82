"""Standard city names, distances to sellers, and buying behaviour on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import behaviour, places


def test_city_names(spark):
    rows = [
        ("SP", "São Paulo"), ("sp ", " sao  paulo"), ("SP", "SÃO PAULO / SP"), ("SP", "são\tpaulo"), ("SP", "* sao paulo"),
        ("RJ", "Sao Paulo"), (None, "são paulo"), (None, "..."), ("SP", "..."), ("SP", "/x"), ("SP", None), ("SP", "4o centenário"),
    ]
    first = spark.createDataFrame(rows + rows[:1], "state string, city string")
    got = {(r.state, r.city): (r.row_count, r.standard_city) for r in places.city_standard_names([first, first.where("state = 'RJ'")]).collect()}
    assert len(got) == 11 and got["SP", "São Paulo"] == (2, "são paulo") and got["RJ", "Sao Paulo"] == (2, "sao paulo")
    assert {got[key][1] for key in (("sp ", " sao  paulo"), ("SP", "SÃO PAULO / SP"), ("SP", "* sao paulo"), ("SP", "são\tpaulo"))} == {"são paulo"}
    assert got[None, "são paulo"] == (1, "são paulo")
    assert got[None, "..."][1] == got["SP", "..."][1] == got["SP", "/x"][1] == "" and got["SP", "4o centenário"][1] == "4o centenário"
    again = places.city_standard_names([spark.createDataFrame([(s or None, c) for (s, _), (_, c) in got.items()], "state string, city string")])
    assert all(r.city == r.standard_city for r in again.collect())


def _km(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, chord)))


@pytest.mark.parametrize("sellers_at", ["everywhere", "one place", "nowhere"])
def test_seller_reach_equals_brute_force(spark, sellers_at):
    pick = random.Random(1)
    spots = {z: (pick.uniform(-30, -20), pick.uniform(-55, -45)) for z in range(300)}
    spots |= {300: (89.5, 10.0), 301: (89.6, -170.0), 302: (0.0, 179.9), 303: (0.1, -179.9), 304: (-89.0, 0.0), 305: (45.0, 9.0), 306: (45.0, 9.0)}
    where = {"everywhere": [*range(0, 300, 7), 301, 303, 306], "one place": [5], "nowhere": []}[sellers_at]
    merchants = [(f"s{z}{k}", z) for z in where for k in range(z % 3 + 1)] + [("lost", 999)]
    customers = [(z, f"u{z % 200}") for z in spots] + [(3, "u3"), (3, "other"), (998, None), (998, "x"), (None, "y")]
    got = {r[0]: tuple(r)[1:] for r in places.seller_reach_by_zip(
        spark.createDataFrame(customers, "customer_zip_code_prefix int, customer_unique_id string"),
        spark.createDataFrame(merchants, "seller_id string, seller_zip_code_prefix int"),
        spark.createDataFrame([(z, *spot) for z, spot in spots.items()], "zip_code_prefix int, lat double, lng double"),
        lambda df: df.cache(),
    ).collect()}
    assert len(got) == len(spots) + 1 and got[998] == (1, None, None) and got[3][0] == 2
    placed = [(spots[z], s) for s, z in merchants if z in spots]
    for z, spot in spots.items():
        far = [_km(spot, other) for other, _ in placed]
        assert got[z][2] == sum(km <= 100 for km in far)
        assert got[z][1] == (pytest.approx(min(far), abs=1e-6) if far else None)


def test_complaint_words(spark):
    reviews = spark.createDataFrame(
        [("o1", 1, "Não", "não CHEGOU, não!"), ("o2", 5, None, "chegou bem2"), ("o3", 2, None, "ruim"), ("o4", None, None, "ruim"), ("o5", 1, " ", "123"), ("o6", 5, "bom", None)],
        "order_id string, review_score int, review_comment_title string, review_comment_message string")
    items = spark.createDataFrame([("o1", "a1"), ("o1", "a2"), ("o1", "b"), ("o2", "a1"), ("o3", "ghost"), ("o4", "a1"), ("o5", "a1"), ("o6", "c")], "order_id string, product_id string")
    products = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b", "B"), ("c", "C")], "product_id string, product_category string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in behaviour.review_complaint_words(reviews, items, products).collect()}
    assert got == {
        ("A", "não"): (1, 1, 2.0), ("A", "chegou"): (2, 1, 1.0), ("A", "bem"): (1, 0, 0.0),
        ("B", "não"): (1, 1, 1.0), ("B", "chegou"): (1, 1, 1.0), ("C", "bom"): (1, 0, None),
    }


def test_category_affinity_equals_brute_force(spark):
    pick = random.Random(2)
    lines = [(f"u{pick.randrange(40)}", f"p{pick.randrange(12)}") for _ in range(200)] + [(None, "p1"), ("u1", "ghost")]
    category = {f"p{i}": f"c{i % 5}" for i in range(12)}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in behaviour.category_affinity(
        spark.createDataFrame(lines, "customer_unique_id string, product_id string"),
        spark.createDataFrame(list(category.items()), "product_id string, product_category string"),
    ).collect()}
    has = {}
    for person, item in lines:
        if person and item in category:
            has.setdefault(person, set()).add(category[item])
    of = lambda *names: sum(set(names) <= held for held in has.values())
    want = {(a, b): (of(a, b), of(a), of(b), pytest.approx(of(a, b) * len(has) / (of(a) * of(b)))) for a in set(category.values()) for b in set(category.values()) if a < b and of(a, b)}
    assert got == want


def test_late_delivery_causes(spark):
    day = lambda n, hour=0: dt.datetime(2018, 3, 1) + dt.timedelta(days=n, hours=hour)
    orders = spark.createDataFrame(
        [
            ("o1", day(0), day(0, 12), day(3), day(9, 5), day(8)),  # late, handed over after its earliest deadline
            ("o2", day(0), day(1), day(2), day(9), day(8)),  # late, handed over in time
            ("o3", day(0), None, None, day(9), day(8)),  # late without a hand-over time
            ("o4", day(1), day(0), day(2), day(8, 23), day(8)),  # on time: the same date counts; approved before it was bought
            ("o5", day(40), None, None, day(41), day(50)), ("o6", day(0), day(1), day(2), None, day(8)),
        ],
        "order_id string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz,"
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    items = spark.createDataFrame([("o1", day(4)), ("o1", day(2)), ("o1", None), ("o2", day(2)), ("o3", day(2))], "order_id string, shipping_limit_date timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in behaviour.late_delivery_causes(orders, items).collect()}
    near = lambda value: pytest.approx(value, abs=1e-12)
    assert got["2018-03"] == (4, near(0.5 / 3), near((2.5 + 1 + 2) / 3), near((6 + 5 / 24 + 7 + 6 + 23 / 24) / 3), 3, 1, 1)
    assert got["2018-04"] == (1, None, None, None, 0, 0, 0)
