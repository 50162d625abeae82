"""Silver to gold: the star schema and the per-person lifecycle.

Aggregates that fix a grain (per zip prefix, per order, per person) are computed
before they are joined, so a join never multiplies rows it should not.  Joins
are plain equi-joins; adaptive execution picks broadcast or sort-merge from the
measured sizes and splits skewed partitions (a hot seller, product or zip).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import band, days_between, months_between_calendar, ntz_literal


def _exact_mean(c: str, scale: int, precision: int) -> F.Column:
    """Mean of a decimal column, rounded once, half away from zero."""
    total = F.sum(c)
    n = F.count(c).cast("decimal(20,0)")
    return F.round(total / n, scale).cast(f"decimal({precision},{scale})")


def geo_by_zip(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: mean coordinates (8 places) and the greatest city and state.

    City and state are chosen independently, by binary comparison.  The aggregate
    is partial before the shuffle, so a prefix holding a large share of the
    points costs one row per map task.
    """
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        _exact_mean("geolocation_lat", 8, 10).alias("lat"),
        _exact_mean("geolocation_lng", 8, 11).alias("lng"),
        F.max("geolocation_city").alias("city"),
        F.max("geolocation_state").alias("state"),
    )


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Total paid per order, every payment row counted."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(20,2)").alias("total_order_payment")
    )


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Highest and mean review score per order."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("review_score").alias("max_review_score"),
            F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        )
    )


def _person_orders(customers: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every order of every person, with the order's review scores.

    One row per (person, order): an account listed twice does not count its
    orders twice.
    """
    accounts = customers.select("customer_id", "customer_unique_id").distinct()
    return accounts.join(
        orders.select("customer_id", "order_id", "order_status", "order_purchase_timestamp"),
        "customer_id",
    ).join(reviews_by_order(reviews), "order_id", "left")


def _person_history(person_orders: DataFrame) -> DataFrame:
    return (
        person_orders.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.countDistinct("order_id").alias("total_orders_placed"),
            F.max("order_status").alias("latest_order_status"),
            F.max("max_review_score").alias("latest_review_score"),
            F.avg("avg_review_score").alias("lifetime_avg_review_score"),
            F.min("order_purchase_timestamp").alias("first_purchase_date"),
            F.max("order_purchase_timestamp").alias("latest_order_date"),
        )
    )


DIM_CUSTOMER_COLUMNS = [
    "customer_unique_id",
    "latest_session_customer_id",
    "total_orders_placed",
    "latest_order_status",
    "latest_review_score",
    "lifetime_avg_review_score",
    "first_purchase_date",
    "latest_order_date",
    "customer_zip_code",
    "customer_state",
    "customer_city",
    "customer_lat",
    "customer_lng",
]


def dim_customer(customers: DataFrame, orders: DataFrame, reviews: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per (person, zip prefix), with the person's whole order history.

    The history is aggregated once per person and joined to each of the person's
    zip prefixes, instead of joining every account to every other account of the
    same person.  Location comes from the prefix's geolocation summary.
    """
    pairs = customers.groupBy("customer_unique_id", F.col("customer_zip_code_prefix").alias("customer_zip_code")).agg(
        F.max("customer_id").alias("latest_session_customer_id")
    )
    history = _person_history(_person_orders(customers, orders, reviews))
    geo = geo_by_zip(geolocation).withColumnRenamed("zip_code_prefix", "customer_zip_code")
    return (
        pairs.join(history, "customer_unique_id", "left")
        .join(geo, "customer_zip_code", "left")
        .select(
            "customer_unique_id",
            "latest_session_customer_id",
            F.coalesce("total_orders_placed", F.lit(0).cast("long")).alias("total_orders_placed"),
            "latest_order_status",
            "latest_review_score",
            "lifetime_avg_review_score",
            "first_purchase_date",
            "latest_order_date",
            "customer_zip_code",
            F.coalesce("state", F.lit("Unknown")).alias("customer_state"),
            F.coalesce("city", F.lit("Unknown/Unmapped")).alias("customer_city"),
            F.col("lat").alias("customer_lat"),
            F.col("lng").alias("customer_lng"),
        )
    )


def dim_customer_latest(customers: DataFrame, orders: DataFrame, reviews: DataFrame,
                        geolocation: DataFrame) -> DataFrame:
    """One row per person, described by their most recent order and its account.

    The latest order is the greatest (purchase time, order id, account id); a
    person without orders is described by their greatest account id.  Picking it
    is a ``max`` of a struct, an ordinary partial aggregate, so a person with
    very many orders never has them gathered in one place.
    """
    accounts = customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )
    candidates = accounts.join(
        orders.select("customer_id", "order_id", "order_status", "order_purchase_timestamp"), "customer_id", "left"
    )
    latest = candidates.groupBy("customer_unique_id").agg(
        F.max(
            F.struct(
                F.col("order_id").isNotNull().alias("has_order"),
                F.col("order_purchase_timestamp").alias("ts"),
                F.col("order_id").alias("order_id"),
                F.col("customer_id").alias("customer_id"),
                F.col("order_status").alias("status"),
                F.col("customer_zip_code_prefix").alias("zip"),
                F.col("customer_city").alias("city"),
                F.col("customer_state").alias("state"),
            )
        ).alias("latest")
    )
    history = _person_history(_person_orders(customers, orders, reviews))
    geo = geo_by_zip(geolocation).select(F.col("zip_code_prefix").alias("customer_zip_code"), "lat", "lng")
    return (
        latest.select(
            "customer_unique_id",
            F.col("latest.customer_id").alias("latest_session_customer_id"),
            F.col("latest.status").alias("status_of_latest"),
            F.col("latest.zip").alias("customer_zip_code"),
            F.col("latest.city").alias("customer_city"),
            F.col("latest.state").alias("customer_state"),
        )
        .join(history, "customer_unique_id", "left")
        .join(geo, "customer_zip_code", "left")
        .select(
            "customer_unique_id",
            "latest_session_customer_id",
            F.coalesce("total_orders_placed", F.lit(0).cast("long")).alias("total_orders_placed"),
            F.col("status_of_latest").alias("latest_order_status"),
            "latest_review_score",
            "lifetime_avg_review_score",
            "first_purchase_date",
            "latest_order_date",
            "customer_zip_code",
            "customer_state",
            "customer_city",
            F.col("lat").alias("customer_lat"),
            F.col("lng").alias("customer_lng"),
        )
    )


FACT_COLUMNS = [
    "order_id",
    "product_id",
    "seller_id",
    "customer_id",
    "customer_unique_id",
    "order_status",
    "item_price",
    "freight_value",
    "total_order_payment",
    "avg_review_score",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
    "order_delivered_customer_date",
]


def fact_sales(order_items: DataFrame, orders: DataFrame, payments: DataFrame, reviews: DataFrame,
               customers: DataFrame) -> DataFrame:
    """One row per item of a known order, with order-level payment and score.

    Orders meet their account first (order grain, the smaller side); then items,
    the payment totals and the review means all join on ``order_id``, so the three
    order-keyed joins share one hash partitioning.  Payment and score repeat on
    every line of an order: never sum them.
    """
    order_side = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "order_delivered_customer_date",
    ).join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    return (
        order_items.select("order_id", "product_id", "seller_id", F.col("price").alias("item_price"), "freight_value")
        .join(order_side, "order_id")
        .join(payments_by_order(payments), "order_id", "left")
        .join(reviews_by_order(reviews).select("order_id", "avg_review_score"), "order_id", "left")
        .select(
            "order_id",
            "product_id",
            "seller_id",
            "customer_id",
            "customer_unique_id",
            "order_status",
            "item_price",
            "freight_value",
            F.coalesce("total_order_payment", F.lit(0).cast("decimal(20,2)")).alias("total_order_payment"),
            F.coalesce("avg_review_score", F.lit(0.0)).alias("avg_review_score"),
            "order_purchase_timestamp",
            "order_estimated_delivery_date",
            "order_delivered_customer_date",
        )
    )


def dim_review(reviews: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame,
               category_translation: DataFrame) -> DataFrame:
    """Each review repeated for every item of its order, with the English category.

    The order id comes from the matched order, so it is NULL for a review of an
    unknown order.  Missing title and message get default texts.  Items meet
    their category before they meet the reviews, so the long texts move by
    order only.
    """
    items = (
        order_items.select(F.col("order_id").alias("item_order_id"), "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .join(category_translation.select("product_category_name", "product_category_name_english"),
              "product_category_name", "left")
    )
    return (
        reviews.alias("r")
        .join(orders.select(F.col("order_id").alias("matched_order_id")),
              F.col("r.order_id") == F.col("matched_order_id"), "left")
        .join(items, F.col("matched_order_id") == F.col("item_order_id"), "left")
        .select(
            F.col("r.review_id").alias("review_id"),
            F.col("matched_order_id").alias("order_id"),
            "product_id",
            "product_category_name_english",
            F.col("r.review_score").alias("review_score"),
            F.coalesce("r.review_comment_title", F.lit("No Title Provided")).alias("review_title"),
            F.coalesce("r.review_comment_message", F.lit("No Written Comment")).alias("review_message"),
            F.col("r.review_creation_date").alias("review_creation_date"),
            F.col("r.review_answer_timestamp").alias("review_answer_timestamp"),
        )
    )


def dim_seller(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Seller and zip prefix, with city and state looked up by the prefix."""
    geo = geo_by_zip(geolocation).select(
        F.col("zip_code_prefix").alias("seller_zip_code"),
        F.col("city").alias("seller_city"),
        F.col("state").alias("seller_state"),
    )
    return (
        sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip_code"))
        .distinct()
        .join(geo, "seller_zip_code", "left")
        .select("seller_id", "seller_zip_code", "seller_city", "seller_state")
    )


def dim_product(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Product with its English category (default ``Unknown/Uncategorized``) and renamed measures."""
    return products.join(
        category_translation.select("product_category_name", "product_category_name_english"),
        "product_category_name",
        "left",
    ).select(
        "product_id",
        F.coalesce("product_category_name_english", F.lit("Unknown/Uncategorized")).alias("product_category"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_desc_length"),
        F.col("product_photos_qty").alias("product_photos_count"),
        F.col("product_weight_g").alias("product_weight_grams"),
    )


def customer_lifecycle(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per person: lifetime spend (item prices), distinct orders, recency and account age.

    Recency counts midnights crossed from the last purchase to ``as_of``; account
    age counts month starts crossed from the first purchase.
    """
    anchor = ntz_literal(as_of)
    per_person = fact.groupBy("customer_unique_id").agg(
        F.sum("item_price").cast("decimal(20,2)").alias("total_spend"),
        F.countDistinct("order_id").alias("total_orders"),
        F.max("order_purchase_timestamp").alias("_last"),
        F.min("order_purchase_timestamp").alias("_first"),
    )
    return per_person.select(
        "customer_unique_id",
        "total_spend",
        "total_orders",
        days_between("_last", anchor).cast("int").alias("recency_days"),
        months_between_calendar("_first", anchor).cast("int").alias("account_age_months"),
    )


def value_segment(total_orders: F.Column, total_spend: F.Column, recency_days: F.Column) -> F.Column:
    """Five value segments; the first matching rule wins and a NULL never matches."""
    return band(
        None,
        [
            ((total_orders >= 2) & (total_spend >= 250), "Core VIP Loyalist"),
            ((total_orders == 1) & (total_spend >= 300), "High-Value Whale"),
            (recency_days > 180, "One-Time Churned"),
            (recency_days <= 60, "Newbie (Fresh Onboard)"),
        ],
        "Standard Active Buyer",
    )


def value_segments(lifecycle: DataFrame) -> DataFrame:
    return lifecycle.withColumn(
        "customer_segment",
        value_segment(F.col("total_orders"), F.col("total_spend"), F.col("recency_days")),
    )


def retention_segment(total_orders: F.Column, recency_days: F.Column) -> F.Column:
    """Five retention segments from recency and frequency; first match wins."""
    return band(
        None,
        [
            ((total_orders >= 2) & (recency_days <= 90), "Core VIP Loyalist"),
            (recency_days > 180, "One-Time Churned"),
            (recency_days.between(91, 180), "Sleeper / At-Risk Customer"),
            ((total_orders == 1) & (recency_days <= 45), "Fresh Onboard (Newbie)"),
        ],
        "Standard Active Buyer",
    )


def recency_segments(lifecycle: DataFrame) -> DataFrame:
    return lifecycle.select(
        "customer_unique_id",
        "recency_days",
        "total_orders",
        retention_segment(F.col("total_orders"), F.col("recency_days")).alias("customer_segment"),
    )
