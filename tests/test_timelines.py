"""Backlog, address history, segment moves and order documents against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import model, timelines
from marketlens.operators.order_documents import export_json, order_documents
from marketlens.plans import jobs

DAY = dt.timedelta(days=1)
ORDERS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)


def test_backlog_equals_counting_each_day(spark):
    pick = random.Random(4)
    rows = []
    for i in range(400):
        bought = dt.datetime(2018, 1, 1) + pick.randrange(60) * DAY * (i % 9 > 0) + dt.timedelta(seconds=pick.randrange(86_400))
        later = [None if pick.random() < 0.3 else bought + dt.timedelta(hours=pick.randrange(-40, 700)) for _ in range(3)]
        rows.append((f"o{i}", "c", pick.choice(["Delivered", "Shipped", " canceled ", "UNAVAILABLE\t", "delivered ", None]), bought, *later, dt.datetime(2018, 1, 5) + pick.randrange(60) * DAY))
    got = {r[0]: tuple(r)[1:] for r in timelines.order_backlog_daily(spark.createDataFrame(rows, ORDERS)).collect()}
    used = [r for r in rows if (s := (r[2] or "").strip().lower()) not in ("canceled", "unavailable") and (s != "delivered" or r[6])]
    day, last = min(r[3] for r in used).date(), max(r[3] for r in used).date()
    assert len(got) == (last - day).days + 1
    while day <= last:
        reached = lambda time: time is not None and time.date() <= day
        still = [r for r in used if reached(r[3]) and not reached(r[6])]
        steps = Counter(2 if reached(r[5]) else 1 if reached(r[4]) else 0 for r in still)
        assert got[day] == (steps[0], steps[1], steps[2], sum(r[7].date() < day for r in still))
        day += DAY
    assert timelines.order_backlog_daily(spark.createDataFrame([], ORDERS)).collect() == []


def test_address_history(spark):
    t = dt.datetime(2018, 1, 1)
    customers = [("a", "p", 1, "x", "SP"), ("b", "p", 1, "X ", "SP"), ("c", "p", 2, "y", None), ("d", "p", 1, "x", "SP"), ("e", "q", 5, "z", "RJ"), ("f", "nobody", 5, "z", "RJ")]
    orders = [("o2", "b", t), ("o1", "a", t), ("o3", "c", t + DAY), ("o4", "d", t + 2 * DAY), ("o5", "e", t), ("o6", "unknown", t)]
    got = timelines.customer_address_history(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame(customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string"),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("p", 1, 1, "X ", "SP", t, t + DAY, 2), ("p", 2, 2, "y", None, t + DAY, t + 2 * DAY, 1), ("p", 3, 1, "x", "SP", t + 2 * DAY, None, 1), ("q", 1, 5, "z", "RJ", t, None, 1),
    ]


def test_newest_address_is_that_of_the_customer_dimension(spark, odd):
    history = jobs.customer_address_history(spark, odd).where("valid_to is null")
    latest = jobs.dim_customer_latest(spark, odd)
    assert history.count() == history.select("customer_unique_id").distinct().count()
    both = history.join(latest.select("customer_unique_id", F.col("customer_zip_code").alias("zip")), "customer_unique_id")
    assert both.count() == history.count() and both.where("not (customer_zip_code <=> zip)").count() == 0


def test_segment_moves_equal_segments_of_each_month(spark):
    pick = random.Random(5)
    lines = []
    for order in range(250):
        at = dt.datetime(2017, 11, 1) + dt.timedelta(days=pick.choice([pick.randrange(60), pick.randrange(400, 480)]), hours=pick.randrange(24))
        lines += [(pick.choice([f"p{order % 90}", None]) if order % 10 == 0 else f"p{order % 90}", f"o{order}", Decimal(pick.randrange(1, 300)), at)] * pick.randrange(1, 3)
    fact = spark.createDataFrame(lines, "customer_unique_id string, order_id string, item_price decimal(10,2), order_purchase_timestamp timestamp_ntz").cache()
    known = fact.where("customer_unique_id is not null")
    first, last = min(r[3] for r in lines if r[0]), max(r[3] for r in lines if r[0])
    wanted, before, month = Counter(), {}, dt.datetime(first.year, first.month, 1)
    while month <= last:
        end = (month + 32 * DAY).replace(day=1)
        past = known.where(F.col("order_purchase_timestamp") < F.lit(end.isoformat(" ")).cast("timestamp_ntz"))
        now = {r.customer_unique_id: r.customer_segment for r in model.value_segments(model.customer_lifecycle(past, end)).collect()}
        wanted.update((f"{month:%Y-%m}", before.get(person), segment) for person, segment in now.items())
        before, month = now, end
    got = timelines.segment_migration(fact).collect()
    assert {tuple(r)[:3]: r.customers for r in got} == dict(wanted) and len(got) == len(wanted)


def test_order_documents_and_their_files(spark, odd, scratch_dir):
    w = jobs.warehouse(spark, odd)
    made = order_documents(w.orders, w.customers, w.order_items, w.payments, w.reviews, w.dim_product)
    got, back = made.collect(), export_json(made, f"{scratch_dir}/documents").collect()
    assert len(got) == w.orders.count() and sorted(map(repr, got)) == sorted(map(repr, back))
    for name, rows in (("items", w.order_items), ("payments", w.payments), ("reviews", w.reviews)):
        assert sum(len(r[name]) for r in got) == rows.join(w.orders.select("order_id"), "order_id", "left_semi").count() > 0
    assert all([i.order_item_id for i in r["items"]] == sorted(i.order_item_id for i in r["items"]) for r in got)
