"""Runnable queries: each takes a session and the root folder of the raw exports.

These are the entry points a scheduler or notebook calls.  Each builds (or
reuses) the :class:`Warehouse` for the root and returns the lazy result; the
caller decides whether to collect, show or write it.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import behaviour, places, quality, reports, timelines
from marketlens.plans.warehouse import Warehouse, store
from marketlens.schemas import GOLD_VIEWS, RAW_TABLES, SILVER_TABLES
from marketlens.session import new_run_dir
from marketlens.sources import files
from marketlens.sources.tables import read_raw, table_path

_CACHE: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()


def exports_state(spark: SparkSession, root: str) -> tuple:
    """Names, sizes and modification times of the files of the raw exports, on any file system."""
    return tuple((name, *files.states(spark, table_path(spark, root, name))) for name in RAW_TABLES)


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse over ``root`` for this session, reused while the files are unchanged."""
    key = (id(spark), spark.sparkContext.applicationId, root, exports_state(spark, root))
    with _LOCK:
        wh = _CACHE.get(key)
        if wh is None:
            wh = Warehouse.from_root(spark, root)
            _CACHE[key] = wh
        return wh


# ---------------------------------------------------------------- silver


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).customers


def clean_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).geolocation


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).orders


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).order_items


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).payments


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).reviews


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).products


def clean_sellers(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).sellers


def clean_category_translation(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).category_translation


# ------------------------------------------------------------------ gold


def geo_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).geo_by_zip


def payments_by_order(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).payments_by_order


def reviews_by_order(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).reviews_by_order


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).dim_customer


def dim_customer_latest(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).dim_customer_latest


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).fact_sales


def dim_review(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).dim_review


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).dim_seller


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).dim_product


def customer_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).customer_lifecycle


def value_segments(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).value_segments


def recency_segments(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).recency_segments


# --------------------------------------------------------------- reports


def category_sentiment(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.category_sentiment(w.fact_sales, w.dim_product, w.reviewed_items)


def main_table(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).main_table()


def purchase_velocity(spark: SparkSession, root: str) -> DataFrame:
    return reports.purchase_velocity(warehouse(spark, root).fact_sales)


def purchase_velocity_by_order(spark: SparkSession, root: str) -> DataFrame:
    return reports.purchase_velocity_by_order(warehouse(spark, root).fact_sales)


def acquisition_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.acquisition_growth(warehouse(spark, root).fact_sales)


def city_density(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_density(warehouse(spark, root).dim_customer)


def first_basket_ltv(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.first_basket_ltv(w.fact_sales, w.dim_product)


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.executive_kpis(w.fact_sales, w.dim_customer, w.reviewed_items, w.dim_product)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(warehouse(spark, root).fact_sales)


def price_tiers(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_tiers(warehouse(spark, root).main_rows("product_id", "item_price"))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.category_revenue_share(w.fact_sales, w.dim_product)


def category_yoy(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_yoy(warehouse(spark, root).main_rows("order_purchase_timestamp", "product_category", "item_price"))


def _rfm_metrics(spark: SparkSession, root: str) -> tuple[Warehouse, DataFrame]:
    """Per-person RFM metrics of the analytical table, stored once per warehouse."""
    w = warehouse(spark, root)
    if "rfm_metrics" not in w._stored:
        w._stored["rfm_metrics"] = store(spark, reports.rfm_metrics(w.main_rows(*reports.RFM_COLUMNS), lambda df: store(spark, df)))
    return w, w._stored["rfm_metrics"]


def _rfm_person_scores(spark: SparkSession, root: str) -> tuple[Warehouse, DataFrame]:
    w, metrics = _rfm_metrics(spark, root)
    if "rfm_person_scores" not in w._stored:
        w._stored["rfm_person_scores"] = store(spark, reports.rfm_person_scores(metrics))
    return w, w._stored["rfm_person_scores"]


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    rows = warehouse(spark, root).main_rows(*reports.RFM_COLUMNS, keep=True)
    _, scores = _rfm_person_scores(spark, root)
    return reports.rfm_scores(rows, scores)


def approx_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    _, metrics = _rfm_metrics(spark, root)
    return reports.approx_rfm_scores(metrics)


def rfm_kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import learning

    _, metrics = _rfm_metrics(spark, root)
    return learning.rfm_kmeans_clusters(metrics)


def low_review_risk_model(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import learning

    w = warehouse(spark, root)
    features = store(spark, learning.order_features(w.fact_sales, w.reviews_by_order))
    return learning.low_review_risk_model(features)


def first_basket_ltv_model(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import learning

    w = warehouse(spark, root)
    features = store(spark, learning.first_basket_features(w.fact_sales, w.dim_product))
    return learning.first_basket_ltv_model(features)


def delivery_promise_model(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import promises

    w = warehouse(spark, root)
    return promises.delivery_promises(store(spark, promises.promise_features(w.orders, w.order_items, w.customers, w.sellers, w.geo_by_zip)))


def review_response_times(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_response_times(warehouse(spark, root).reviews)


def seller_customer_state_flows(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.seller_customer_state_flows(w.fact_sales, w.dim_seller, w.dim_customer_latest)


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.freight_share_by_category(w.fact_sales, w.dim_product)


def price_band_performance(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.price_band_performance(w.fact_sales, w.dim_product)


def review_complaint_words(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return behaviour.review_complaint_words(w.reviews, w.order_items, w.dim_product)


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return behaviour.category_affinity(w.fact_sales, w.dim_product)


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return behaviour.late_delivery_causes(w.orders, w.order_items)


def order_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    return timelines.order_backlog_daily(warehouse(spark, root).orders)


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return timelines.customer_address_history(w.orders, w.customers)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return timelines.segment_migration(warehouse(spark, root).fact_sales)


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON document per order to a new folder, and return the documents."""
    from marketlens.operators import order_documents as documents

    w = warehouse(spark, root)
    made = documents.order_documents(w.orders, w.customers, w.order_items, w.payments, w.reviews, w.dim_product)
    return documents.export_json(made, new_run_dir(spark, "order_documents"))


def city_standard_names(spark: SparkSession, root: str) -> DataFrame:
    """Standard names for the cities of customers, sellers and geolocation points."""
    sources = (("shoppers", "customer"), ("merchants", "seller"), ("geo_points", "geolocation"))
    return places.city_standard_names([
        read_raw(spark, root, name).select(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("city")) for name, prefix in sources
    ])


def seller_reach_by_zip(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return places.seller_reach_by_zip(w.customers, w.sellers, w.geo_by_zip, lambda df: store(spark, df))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_summary(warehouse(spark, root).value_segments)


def supply_demand_by_state(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.supply_demand_by_state(w.dim_customer, w.dim_seller)


def delivery_vs_review(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_vs_review(warehouse(spark, root).main_rows(*reports.DELIVERY_COLUMNS, keep=True))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    w, scores = _rfm_person_scores(spark, root)
    w.keep("customer_lifecycle")  # both segmentations read it
    return reports.customer_profile(w.dim_customer_latest, w.value_segments, w.recency_segments, scores)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.seller_scorecard(w.fact_sales, w.dim_seller)


def state_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.state_delivery_performance(w.fact_sales, w.dim_customer_latest)


def delivery_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_outliers(warehouse(spark, root).fact_sales)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.payment_reconciliation(w.orders, w.order_items, w.payments)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_retention(warehouse(spark, root).fact_sales)


def payment_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.payment_mix_monthly(w.payments, w.orders)


def approx_persons_by_month(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.approx_persons_by_month(w.fact_sales, w.dim_customer_latest)


def approx_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.approx_price_percentiles(w.fact_sales, w.dim_product)


# --------------------------------------------------------------- quality


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.contract_violations({name: read_raw(spark, root, name) for name in RAW_TABLES})


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    tables = {name: w.silver(name) for name in SILVER_TABLES}
    tables.update({name: w.gold(name) for name in GOLD_VIEWS})
    return quality.row_counts(tables)


DUPLICATE_KEY_CHECKS = (
    ("customers.customer_id", "customers", ["customer_id"]),
    ("customers.customer_unique_id", "customers", ["customer_unique_id"]),
    ("order_items.order_id+order_item_id", "order_items", ["order_id", "order_item_id"]),
    ("sellers.seller_id", "sellers", ["seller_id"]),
    ("dim_customer.customer_unique_id", "dim_customer", ["customer_unique_id"]),
    ("dim_review.order_id+product_id", "dim_review", ["order_id", "product_id"]),
)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return quality.union_all(
        [quality.duplicate_keys(getattr(w, table), keys, name) for name, table, keys in DUPLICATE_KEY_CHECKS]
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    frames = [quality.null_profile(w.silver(t), t) for t in SILVER_TABLES]
    frames += [quality.null_profile(w.gold(v), v) for v in GOLD_VIEWS]
    return quality.union_all(frames)


def whitespace_profile(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import types as T

    w = warehouse(spark, root)
    frames = []
    for t in SILVER_TABLES:
        df = w.silver(t)
        cols = [
            f.name
            for f in df.schema.fields
            if isinstance(f.dataType, T.StringType)
            and f.name not in ("review_comment_title", "review_comment_message")
        ]
        if cols:
            frames.append(quality.whitespace_profile(df, t, cols))
    return quality.union_all(frames)


def leading_symbol_count(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return quality.leading_symbol_count(w.raw["geo_points"], "geolocation_city", "raw").unionByName(
        quality.leading_symbol_count(w.geolocation, "geolocation_city", "silver")
    )


def value_domain(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return quality.union_all(
        [
            quality.value_domain(w.customers, "customer_city"),
            quality.value_domain(w.geolocation, "geolocation_state"),
            quality.value_domain(w.orders, "order_status"),
        ]
    )


def range_profile(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return quality.union_all(
        [
            quality.range_profile(w.geolocation, "geolocation_lat", "geolocation_lat", -33.75, 5.27),
            quality.range_profile(w.geolocation, "geolocation_lng", "geolocation_lng", -73.99, -34.79),
            quality.range_profile(w.dim_customer, "lifetime_avg_review_score", "lifetime_avg_review_score", 1, 5),
            quality.range_profile(w.fact_sales, "avg_review_score", "avg_review_score", 0, 5),
        ]
    )


def null_rows(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return quality.null_rows(w.orders, w.products)


def sign_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.sign_profile(warehouse(spark, root).order_items, ["price", "freight_value"])


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return quality.orphan_keys(w.order_items, w.products, "product_id", "order_items.product_id->products").unionByName(
        quality.orphan_keys(w.fact_sales, w.dim_product, "product_id", "fact_sales.product_id->dim_product")
    )


def review_orphan_trace(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return quality.review_orphan_trace(w.reviews, w.orders, w.order_items)


def geo_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return quality.geo_coverage_gaps(w.customers, w.geolocation)


def order_count_mismatches(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return quality.order_count_mismatches(w.dim_customer, w.fact_sales)


def timeline_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.timeline_violations(warehouse(spark, root).fact_sales)


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_coverage(warehouse(spark, root).order_items, "shipping_limit_date")


def sales_baseline(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_baseline(warehouse(spark, root).fact_sales)


def key_volumes(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_volumes(warehouse(spark, root).fact_sales)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.plans.checks import quality_report as report

    return report(warehouse(spark, root).with_stored_gold())


def silver_load(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.plans.loads import silver_load_job

    return silver_load_job(spark, root)


def gold_publish(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.plans.loads import gold_publish_job

    return gold_publish_job(spark, root)
