"""Hand-computed cases on small tables built here, odd rows included.

Ids, names and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import model, quality, reports
from marketlens.operators.quintiles import add_tiles, global_rank, tile_of_rank
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import RAW_SCHEMAS

T0 = dt.datetime(2018, 1, 10, 12, 0, 0)
LOADED = dt.datetime(2020, 1, 1)


def D(x: str) -> Decimal:
    return Decimal(x)


def raw(spark, **tables):
    out = {}
    for name, schema in RAW_SCHEMAS.items():
        out[name] = spark.createDataFrame(tables.get(name, []), schema)
    return out


def order(oid, cid, status="delivered", ts=T0, delivered=None, estimated=None):
    return (oid, cid, status, ts, ts, None, delivered, estimated or ts + dt.timedelta(days=20))


def line(oid, n, pid="p1", sid="s1", price="10.00", freight="1.00"):
    return (oid, n, pid, sid, T0, D(price), D(freight))


def customer(cid, person, zip_code=1000, city="cidade", state="SP"):
    return (cid, person, zip_code, city, state)


def review(rid, oid, score, answer=T0, created=T0, title=None, message=None):
    return (rid, oid, score, title, message, created, answer)


def product(pid, category="cat_a", weight=100):
    return (pid, category, 10, 100, 1, weight, 10, 10, 10)


# ------------------------------------------------------------------ cleansing


def test_city_cleaning(spark):
    rows = [(1, D("-1.0"), D("-1.0"), c, "SP") for c in ["* cidade", "4o c", "águas", "...", None, "  vila x ", "...x"]]
    w = Warehouse(spark, raw(spark, geo_points=rows), loaded_at=LOADED)
    got = [r.geolocation_city for r in w.geolocation.collect()]
    assert got == ["cidade", "4o c", "águas", "...", None, "vila x", "x"]
    again = Warehouse(spark, raw(spark, geo_points=[(1, D("0"), D("0"), c, "SP") for c in got]), loaded_at=LOADED)
    assert [r.geolocation_city for r in again.geolocation.collect()] == got


def test_status_cleaning(spark):
    statuses = ["  IN TRANSIT ", "", None, " Delivered", "sHIPPED"]
    w = Warehouse(spark, raw(spark, purchase_orders=[order(f"o{i}", "c", s) for i, s in enumerate(statuses)]),
                  loaded_at=LOADED)
    got = [r.order_status for r in w.orders.orderBy("order_id").collect()]
    assert got == ["In transit", "", None, " delivered", "Shipped"]


def test_review_dedup_prefers_latest_answer_then_smallest_order(spark):
    rows = [
        review("r1", "b", 3),
        review("r1", "a", 4),
        review(None, "c", 5),
        review("r2", "x", 1, answer=T0),
        review("r2", "y", 2, answer=T0 + dt.timedelta(days=1)),
        review("r3", "z", 2, answer=None),
        review("r3", "z", 5, answer=T0),
    ]
    w = Warehouse(spark, raw(spark, order_reviews=rows), loaded_at=LOADED)
    got = {r.review_id: (r.order_id, r.review_score) for r in w.reviews.collect()}
    assert got == {"r1": ("a", 4), "r2": ("y", 2), "r3": ("z", 5)}


def test_product_dedup_keeps_heaviest_and_fills_defaults(spark):
    rows = [product("p1", weight=5), product("p1", weight=9), product("p1", weight=None),
            (None, "x", 1, 1, 1, 1, 1, 1, 1), ("p2", None, None, None, None, None, None, None, None),
            ("p3", "", 1, 1, 1, 1, 1, 1, 1)]
    w = Warehouse(spark, raw(spark, catalog_products=rows), loaded_at=LOADED)
    got = {r.product_id: r for r in w.products.collect()}
    assert set(got) == {"p1", "p2", "p3"}
    assert got["p1"].product_weight_g == 9
    assert got["p2"].product_category_name == "Uncategorized" and got["p2"].product_weight_g == 0
    assert got["p3"].product_category_name == ""


# ----------------------------------------------------------------- star schema


def test_dim_customer_grain_and_latest(spark):
    tables = raw(
        spark,
        shoppers=[customer("c1", "u1", 1), customer("c2", "u1", 2, city="nova", state="RJ"),
                  customer("c3", None, 3)],
        purchase_orders=[order("o1", "c1", "shipped", T0), order("o2", "c2", "delivered", T0 + dt.timedelta(days=5))],
        geo_points=[(1, D("-10.00000000"), D("-40.00000000"), "alpha", "AA"),
                    (1, D("-10.00000001"), D("-40.00000000"), "beta", "AB")],
    )
    w = Warehouse(spark, tables, loaded_at=LOADED)
    dim = {(r.customer_unique_id, r.customer_zip_code): r for r in w.dim_customer.collect()}
    assert set(dim) == {("u1", 1), ("u1", 2), (None, 3)}
    assert dim[("u1", 1)].latest_order_status == "Shipped" and dim[("u1", 1)].total_orders_placed == 2
    assert dim[("u1", 1)].customer_city == "beta" and dim[("u1", 1)].customer_state == "AB"
    assert dim[("u1", 1)].customer_lat == D("-10.00000001")  # the mean ends in half a unit, rounded away from zero
    assert dim[("u1", 2)].customer_city == "Unknown/Unmapped" and dim[("u1", 2)].customer_lat is None
    assert dim[(None, 3)].total_orders_placed == 0
    latest = {r.customer_unique_id: r for r in w.dim_customer_latest.collect()}
    assert set(latest) == {"u1"}
    assert latest["u1"].latest_order_status == "Delivered" and latest["u1"].customer_zip_code == 2
    assert latest["u1"].customer_city == "nova" and latest["u1"].latest_session_customer_id == "c2"


def test_geo_mean_rounds_half_away_from_zero(spark):
    pts = [(7, D("-0.00000001"), D("0.00000001"), "a", "S"), (7, D("-0.00000002"), D("0.00000002"), "a", "S")]
    w = Warehouse(spark, raw(spark, geo_points=pts), loaded_at=LOADED)
    r = w.geo_by_zip.collect()[0]
    assert r.lat == D("-0.00000002") and r.lng == D("0.00000002")


def test_fact_repeats_order_level_payment_and_zero_score(spark):
    tables = raw(
        spark,
        shoppers=[customer("c1", "u1")],
        purchase_orders=[order("o1", "c1")],
        order_lines=[line("o1", 1), line("o1", 2), line("ghost", 1)],
        order_payments=[("o1", 1, "credit_card", 1, D("30.00")), ("o1", 2, "voucher", 1, D("20.00"))],
    )
    w = Warehouse(spark, tables, loaded_at=LOADED)
    rows = w.fact_sales.collect()
    assert len(rows) == 2
    assert all(r.total_order_payment == D("50.00") and r.avg_review_score == 0.0 for r in rows)


def test_review_of_unknown_order_is_traced(spark):
    tables = raw(spark, order_reviews=[review("r1", "nope", 4)], purchase_orders=[order("o1", "c1")])
    w = Warehouse(spark, tables, loaded_at=LOADED)
    r = w.dim_review.collect()
    assert len(r) == 1 and r[0].order_id is None and r[0].product_id is None
    assert r[0].review_title == "No Title Provided" and r[0].review_message == "No Written Comment"
    trace = quality.review_orphan_trace(w.reviews, w.orders, w.order_items).collect()[0]
    assert (trace.no_order_id, trace.no_items, trace.no_order) == (0, 1, 1)


def test_lifecycle_counts_calendar_days_and_months(spark):
    tables = raw(
        spark,
        shoppers=[customer("c1", "u1")],
        purchase_orders=[order("o1", "c1", ts=dt.datetime(2018, 1, 31, 23, 59))],
        order_lines=[line("o1", 1)],
    )
    w = Warehouse(spark, tables, loaded_at=LOADED, as_of=dt.datetime(2018, 2, 1))
    r = w.customer_lifecycle.collect()[0]
    assert (r.recency_days, r.account_age_months) == (1, 1)


@pytest.mark.parametrize(
    "orders,spend,recency,expected",
    [(2, "250", 400, "Core VIP Loyalist"), (1, "300", 400, "High-Value Whale"),
     (2, "249.99", 181, "One-Time Churned"), (1, "10", 60, "Newbie (Fresh Onboard)"),
     (1, "10", 61, "Standard Active Buyer"), (None, None, None, "Standard Active Buyer")],
)
def test_value_segment_rules(spark, orders, spend, recency, expected):
    df = spark.createDataFrame([(orders, D(spend) if spend else None, recency)],
                               "o bigint, s decimal(20,2), r int")
    got = df.select(model.value_segment(F.col("o"), F.col("s"), F.col("r")).alias("x")).collect()[0].x
    assert got == expected


@pytest.mark.parametrize(
    "orders,recency,expected",
    [(2, 90, "Core VIP Loyalist"), (2, 91, "Sleeper / At-Risk Customer"), (2, 181, "One-Time Churned"),
     (1, 45, "Fresh Onboard (Newbie)"), (1, 46, "Standard Active Buyer"), (1, -3, "Fresh Onboard (Newbie)")],
)
def test_retention_segment_rules(spark, orders, recency, expected):
    df = spark.createDataFrame([(orders, recency)], "o bigint, r int")
    assert df.select(model.retention_segment(F.col("o"), F.col("r")).alias("x")).collect()[0].x == expected


# -------------------------------------------------------------------- reports


def test_sentiment_volume_is_line_times_review_rows(spark):
    tables = raw(
        spark,
        shoppers=[customer("c1", "u1")],
        purchase_orders=[order("o1", "c1", delivered=T0 + dt.timedelta(days=3), estimated=T0 + dt.timedelta(days=4))],
        order_lines=[line("o1", 1), line("o1", 2), line("o1", 3)],
        order_reviews=[review("r1", "o1", 5)],
        catalog_products=[product("p1")],
        category_names=[("cat_a", "cat_a_en")],
    )
    w = Warehouse(spark, tables, loaded_at=LOADED)
    r = reports.category_sentiment(w.fact_sales, w.dim_product, w.dim_review).collect()[0]
    assert r.total_items_purchased == 9 and r.avg_days_delayed == -1 and r.category_sentiment == "Exceptional"


def test_sentiment_labels_use_unrounded_mean(spark):
    df = spark.createDataFrame([(4500, 1000), (4496, 1000), (3000, 1000), (2000, 1000), (1990, 1000)], "s long, n long")
    got = [r.x for r in df.select(reports._sentiment_label(F.col("s"), F.col("n")).alias("x")).collect()]
    assert got == ["Exceptional", "Highly Satisfied", "Neutral/Indifferent", "Low Satisfaction",
                   "Severe Dissatisfaction"]


def test_velocity_lines_versus_orders(spark):
    tables = raw(
        spark,
        shoppers=[customer("c1", "u1"), customer("c2", "u1")],
        purchase_orders=[order("o1", "c1", ts=T0), order("o2", "c2", ts=T0 + dt.timedelta(days=10))],
        order_lines=[line("o1", 1), line("o1", 2), line("o2", 1)],
    )
    w = Warehouse(spark, tables, loaded_at=LOADED)
    by_line = reports.purchase_velocity(w.fact_sales).collect()[0]
    by_order = reports.purchase_velocity_by_order(w.fact_sales).collect()[0]
    assert (by_line.total_repeat_buyers, by_line.fastest_conversion_days) == (1, 0)
    assert (by_order.total_repeat_buyers, by_order.average_days_to_second_purchase) == (1, 10)


def test_acquisition_growth_skips_missing_months(spark):
    jan, mar = dt.datetime(2018, 1, 5), dt.datetime(2018, 3, 5)
    people = [("u1", jan), ("u2", jan), ("u3", mar), ("u4", mar), ("u5", mar)]
    tables = raw(
        spark,
        shoppers=[customer(f"c{p}", p) for p, _ in people],
        purchase_orders=[order(f"o{p}", f"c{p}", ts=t) for p, t in people],
        order_lines=[line(f"o{p}", 1) for p, _ in people],
    )
    w = Warehouse(spark, tables, loaded_at=LOADED)
    got = [(r.acquisition_period, r.previous_month_acquisition, r.mom_acquisition_growth_percentage)
           for r in reports.acquisition_growth(w.fact_sales).orderBy("acquisition_period").collect()]
    assert got == [("2018-01", 0, D("0.00")), ("2018-03", 2, D("50.00"))]


def test_price_bands(spark):
    prices = ["49.99", "50", "100", "100.01", "500", "500.01", None]
    df = spark.createDataFrame([("p", D(p) if p else None) for p in prices], "product_id string, item_price decimal(10,2)")
    got = {r.cost_range: r.total_products for r in reports.price_tiers(df).collect()}
    assert got == {"Below 50": 1, "50-100": 2, "100-500": 2, "Above 500": 2}


def test_price_bands_show_how_products_sell(spark):
    fact = spark.createDataFrame(
        [("o1", "p1", D("10.00"), D("5.00"), 4.0), ("o1", "p1", D("30.00"), D("5.00"), 4.0), ("o2", "p1", D("20.00"), D("5.00"), 0.0),
         ("o4", "p1", D("20.00"), D("5.00"), 1.5), ("o3", "p1", D("600.00"), D("0.00"), 0.0), ("o3", "ghost", D("0.00"), D("7.00"), 1.0)],
        "order_id string, product_id string, item_price decimal(10,2), freight_value decimal(10,2), avg_review_score double")
    dim = spark.createDataFrame([("p1", "cat")], "product_id string, product_category string")
    rows = reports.price_band_performance(fact, dim)
    assert rows.dtypes == [
        ("cost_range", "string"), ("product_category", "string"), ("revenue", "decimal(20,2)"), ("sales_lines", "bigint"), ("orders", "bigint"),
        ("freight_percentage", "decimal(20,2)"), ("average_review_score", "double"),
    ]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows.collect()} == {
        ("Below 50", "cat"): (D("80.00"), 4, 3, D("25.00"), 2.75),  # two lines of one order count as one review
        ("Above 500", "cat"): (D("600.00"), 1, 1, D("0.00"), None),
        ("Below 50", None): (D("0.00"), 1, 1, None, 1.0),
    }


def test_revenue_share_does_not_overflow(spark):
    fact = spark.createDataFrame([("p1", D("99999999.99")), ("p1", D("99999999.99")), ("ghost", D("0.02"))],
                                 "product_id string, item_price decimal(10,2)")
    dim = spark.createDataFrame([("p1", "cat")], "product_id string, product_category string")
    got = {r.product_category: r for r in reports.category_revenue_share(fact, dim).collect()}
    assert got["cat"].total_sales_revenue == D("199999999.98") and got[None].revenue_contribution_percentage == D("0.00")


def test_category_yoy_skips_missing_years(spark):
    main = spark.createDataFrame(
        [(dt.datetime(2016, 5, 1), "c", D("10.00")), (dt.datetime(2018, 5, 1), "c", D("30.00"))],
        "order_purchase_timestamp timestamp_ntz, product_category string, item_price decimal(10,2)",
    )
    got = {r.order_year: r for r in reports.category_yoy(main).collect()}
    assert got["2016"].avg_sales == D("20.000000") and got["2016"].py_change == "NO CHANGE"
    assert got["2018"].py_sales == D("10.00") and got["2018"].diff_py == D("20.00")
    assert got["2018"].py_change == "INCREASE" and got["2018"].avg_change == "ABOVE AVG"


def days(n):
    return T0 + dt.timedelta(days=n)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_main_table_merges_units_and_repeats_reviews_and_zips(spark):
    unit = ("o1", "u1", "p1", "s1", D("10.00"), D("1.00"), T0, days(3), days(5))
    fact = spark.createDataFrame(
        [unit, unit, ("o2", *unit[1:])],  # the second order has no review
        "order_id string, customer_unique_id string, product_id string, seller_id string, item_price decimal(10,2), freight_value decimal(10,2),"
        " order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    people = spark.createDataFrame([("u1", "alpha", "SP", 1), ("u1", "beta", "RJ", 2)],
                                   "customer_unique_id string, customer_city string, customer_state string, customer_zip_code int")
    segments = spark.createDataFrame([("u1", "loyal")], "customer_unique_id string, customer_segment string")
    products = spark.createDataFrame([("p1", "cat")], "product_id string, product_category string")
    reviews = spark.createDataFrame([("o1", "r1", 5, "t", "m"), ("o1", "r1", 5, "t", "m"), ("o1", "r2", 1, "t", "m"), (None, "r3", 1, "t", "m")],
                                    "order_id string, review_id string, review_score int, review_title string, review_message string")
    sellers = spark.createDataFrame([("s1", "gamma", "MG", 9)], "seller_id string, seller_city string, seller_state string, seller_zip_code int")
    got = reports.main_table(fact, people, segments, products, reviews, sellers).collect()
    assert sorted((r.review_id, r.customer_zip_code) for r in got) == [("r1", 1), ("r1", 2), ("r2", 1), ("r2", 2)]
    assert {(r.order_id, r.order_month_year, r.actual_delivery_days, r.days_before_or_after_estimate, r.total_customer_transaction_value,
             r.customer_segment, r.product_category, r.seller_state) for r in got} == {("o1", "2018-01", 3, 2, D("11.00"), "loyal", "cat", "MG")}


def test_executive_kpis(spark):
    fact = spark.createDataFrame([("o1", D("10.00")), ("o1", D("20.00")), ("o2", D("5.01"))], "order_id string, item_price decimal(10,2)")
    people = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u2", "a")], "customer_unique_id string, customer_city string")
    reviews = spark.createDataFrame([("r1", 5), ("r1", 5), ("r2", 4)], "review_id string, review_score int")
    products = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "product_id string")
    assert dict(rows_of(reports.executive_kpis(fact, people, reviews, products))) == {
        "Total Registered Customers": D("2.00"), "Total Transactional Sales": D("35.01"), "Average Item Basket Price": D("11.67"),
        "Total Reviews Logged": D("2.00"), "Average Customer Rating Score": D("4.67"), "Total Gross Orders Placed": D("2.00"),
        "Total Unique Products in Catalog": D("3.00"), "Total Unique Buying Hubs (Cities)": D("2.00"),
    }


def test_first_basket_counts_a_person_in_each_of_its_categories(spark):
    fact = spark.createDataFrame(
        [("u1", "o1", "p1", D("10.00"), T0), ("u1", "o1", "p2", D("20.00"), T0), ("u1", "o2", "p3", D("70.00"), days(1)),
         ("u2", "o3", "p1", D("30.01"), T0), (None, "o4", "p1", D("999.00"), T0)],
        "customer_unique_id string, order_id string, product_id string, item_price decimal(10,2), order_purchase_timestamp timestamp_ntz")
    products = spark.createDataFrame([("p1", "a"), ("p2", "b"), ("p3", "c")], "product_id string, product_category string")
    assert [tuple(r) for r in reports.first_basket_ltv(fact, products).collect()] == [("b", 1, D("100.00"), D("2.00")), ("a", 2, D("65.01"), D("1.50"))]


def test_seller_scorecard_counts_each_order_once(spark):
    fact = spark.createDataFrame(
        [("s1", "o1", D("10.00"), 5.0, days(5), days(3)), ("s1", "o1", D("20.00"), 5.0, days(5), days(3)),
         ("s1", "o2", D("5.00"), 0.0, days(3) + dt.timedelta(hours=2), days(3)),  # later on the promised day is not late
         ("s1", "o3", D("1.00"), 2.0, None, days(3))],
        "seller_id string, order_id string, item_price decimal(10,2), avg_review_score double,"
        " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    sellers = spark.createDataFrame([("s1", "RJ"), ("s1", "SP")], "seller_id string, seller_state string")
    assert rows_of(reports.seller_scorecard(fact, sellers)) == [("s1", "SP", D("36.00"), 4, 3, 3.5, D("50.00"))]


def test_cohort_retention_counts_calendar_months(spark):
    bought = [("u1", dt.datetime(2018, 1, 10)), ("u1", dt.datetime(2018, 1, 20)), ("u1", dt.datetime(2018, 3, 1)),
              ("u2", dt.datetime(2018, 1, 31)), ("u3", dt.datetime(2018, 3, 5)), (None, dt.datetime(2018, 3, 5))]
    fact = spark.createDataFrame(bought, "customer_unique_id string, order_purchase_timestamp timestamp_ntz")
    assert rows_of(reports.cohort_retention(fact)) == [("2018-01", 0, 2, 2), ("2018-01", 2, 1, 2), ("2018-03", 0, 1, 1)]


def test_payment_reconciliation_lists_only_differences(spark):
    orders = spark.createDataFrame([(f"o{i}", "Delivered") for i in range(1, 6)], "order_id string, order_status string")
    items = spark.createDataFrame([(o, D("10.00"), D("1.00")) for o in ("o1", "o1", "o2", "o5")],
                                  "order_id string, price decimal(10,2), freight_value decimal(10,2)")
    paid = spark.createDataFrame([("o1", D("20.00")), ("o1", D("2.00")), ("o2", D("10.00")), ("o3", D("5.00"))],
                                 "order_id string, payment_value decimal(10,2)")
    assert rows_of(reports.payment_reconciliation(orders, items, paid)) == [
        ("o2", "Delivered", D("11.00"), D("10.00"), D("-1.00"), 1, 1),
        ("o3", "Delivered", D("0.00"), D("5.00"), D("5.00"), 0, 1),
        ("o5", "Delivered", D("11.00"), D("0.00"), D("-11.00"), 1, 0),
    ]


def test_review_response_times(spark):
    reviews = spark.createDataFrame([(5, T0, days(2)), (5, T0, days(31)), (5, T0, None), (None, T0, T0)],
                                    "review_score int, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    assert rows_of(reports.review_response_times(reviews)) == [
        (5, 3, D("16.50"), 31, D("50.00")), (None, 1, D("0.00"), 0, D("0.00")),
    ]


def test_state_flows_count_shipments(spark):
    fact = spark.createDataFrame(
        [("o1", "s1", "u1", T0, days(4), days(3)), ("o1", "s1", "u1", T0, days(4), days(3)), ("o2", "s1", "u1", T0, days(1), days(3)),
         ("o3", "ghost", "nobody", T0, days(2), days(3)), ("o4", "s1", "u1", T0, None, days(3))],
        "order_id string, seller_id string, customer_unique_id string, order_purchase_timestamp timestamp_ntz,"
        " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    sellers = spark.createDataFrame([("s1", "SP")], "seller_id string, seller_state string")
    people = spark.createDataFrame([("u1", "RJ")], "customer_unique_id string, customer_state string")
    assert rows_of(reports.seller_customer_state_flows(fact, sellers, people)) == [
        ("SP", "RJ", 2, D("2.50"), D("50.00")), (None, None, 1, D("2.00"), D("0.00")),
    ]


def test_freight_share(spark):
    fact = spark.createDataFrame(
        [("p1", D("100.00"), D("10.00"), T0), ("p1", D("100.00"), D("0.00"), T0), ("ghost", D("0.00"), D("5.00"), T0)],
        "product_id string, item_price decimal(10,2), freight_value decimal(10,2), order_purchase_timestamp timestamp_ntz")
    products = spark.createDataFrame([("p1", "cat")], "product_id string, product_category string")
    assert rows_of(reports.freight_share_by_category(fact, products)) == [
        ("cat", "2018-01", 2, D("200.00"), D("10.00"), D("5.00"), D("50.00")),
        (None, "2018-01", 1, D("0.00"), D("5.00"), None, D("0.00")),
    ]


# --------------------------------------------------------------- quintiles


def test_tile_formula_equals_ntile(spark):
    for n in range(1, 61):
        df = spark.range(1, n + 1).withColumn("nt", F.ntile(5).over(Window.orderBy("id")))
        got = df.select("nt", tile_of_rank(F.col("id"), F.lit(n).cast("long"), 5).alias("t")).collect()
        assert all(r.nt == r.t for r in got), n


def test_distributed_rank_splits_ties_across_buckets(spark):
    rows = [(f"u{i:03d}", 1 if i % 10 else i) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_unique_id string, frequency long")
    ranked = global_rank(df, [F.col("frequency"), F.col("customer_unique_id")], "r", buckets=7).collect()
    expected = sorted(rows, key=lambda x: (x[1], x[0]))
    assert sorted((r.r, r.customer_unique_id) for r in ranked) == [(i + 1, e[0]) for i, e in enumerate(expected)]


def test_seven_equal_persons_get_ntile_order(spark):
    df = spark.createDataFrame([(f"u{i}", 1) for i in range(7)], "customer_unique_id string, frequency long")
    got = add_tiles(df, "customer_unique_id", {"f": [F.col("frequency"), F.col("customer_unique_id")]}, buckets=3)
    assert [r.f for r in got.orderBy("customer_unique_id").collect()] == [1, 1, 2, 2, 3, 4, 5]


# ------------------------------------------------------------------- checks


def test_whitespace_sign_and_orphans(spark):
    df = spark.createDataFrame([(" a", D("-1")), ("b ", D("0")), (" c ", D("5")), (None, None)],
                               "s string, price decimal(10,2)")
    ws = quality.whitespace_profile(df, "t", ["s"]).collect()[0]
    assert (ws.leading_space, ws.trailing_space) == (2, 2)
    sign = quality.sign_profile(df, ["price"]).collect()[0]
    assert (sign.negative_count, sign.zero_count) == (1, 1)
    child = spark.createDataFrame([("x",), ("x",), (None,), ("ok",)], "product_id string")
    parent = spark.createDataFrame([("ok",)], "product_id string")
    o = quality.orphan_keys(child, parent, "product_id", "c").collect()[0]
    assert (o.missing_keys, o.affected_rows) == (1, 3)


def test_contract_violations(spark):
    tables = raw(
        spark,
        shoppers=[customer("c1", "u1"), customer("c1", "u2"), customer(None, "u3"), customer("c4", "u4", state="XXX")],
        order_payments=[(None, 1, "voucher", 1, D("1.00"))],
    )
    got = {(r.table_name, r.column_name, r.rule): r.violating_rows
           for r in quality.contract_violations(tables).collect()}
    assert got[("shoppers", "customer_id", "primary_key")] == 3
    assert got[("shoppers", "customer_id", "not_null")] == 1
    assert got[("shoppers", "customer_state", "max_length")] == 1
    assert got[("order_payments", "order_id", "not_null")] == 1
    assert ("order_reviews", "review_comment_message", "max_length") not in got


def _clean_tables(spark, price="10.00"):
    return raw(
        spark,
        shoppers=[customer("c1", "u1", 1000)],
        geo_points=[(1000, D("-10.00000000"), D("-40.00000000"), "cidade", "SP")],
        purchase_orders=[("o1", "c1", "delivered", T0, T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=3),
                          T0 + dt.timedelta(days=5))],
        order_lines=[line("o1", 1, price=price)],
        order_payments=[("o1", 1, "credit_card", 1, D("11.00"))],
        order_reviews=[review("r1", "o1", 5, answer=T0 + dt.timedelta(days=4), created=T0 + dt.timedelta(days=4),
                              title="ok", message="fine")],
        catalog_products=[product("p1")],
        merchants=[("s1", 1000, "cidade", "SP")],
        category_names=[("cat_a", "cat_a_en")],
    )


def test_quality_report_passes_clean_data_and_fails_planted_fault(spark):
    from marketlens.plans.checks import quality_report

    clean = quality_report(Warehouse(spark, _clean_tables(spark), loaded_at=LOADED)).collect()
    assert [r.check_name for r in clean if r.status == "fail"] == []
    faulty = quality_report(Warehouse(spark, _clean_tables(spark, price="-1.00"), loaded_at=LOADED)).collect()
    failed = {r.check_name for r in faulty if r.status == "fail"}
    assert failed == {"negative:silver.order_items.price"}


def test_anchor_and_load_time_ignore_session_time_zone(spark):
    tables = raw(
        spark,
        shoppers=[customer("c1", "u1")],
        purchase_orders=[order("o1", "c1", ts=dt.datetime(2018, 9, 2, 23, 30))],
        order_lines=[line("o1", 1)],
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        w = Warehouse(spark, tables, loaded_at=dt.datetime(2020, 1, 1, 0, 0), as_of=dt.datetime(2018, 9, 3))
        life = w.customer_lifecycle.collect()[0]
        stamp = w.customers.collect()[0].dwn_create_date
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert life.recency_days == 1
    assert stamp == dt.datetime(2020, 1, 1, 0, 0)
