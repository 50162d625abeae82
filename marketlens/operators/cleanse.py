"""Bronze to silver: the nine cleaning steps.

Every step is a narrow projection except the two de-duplications, which shuffle
once by their key.  Each takes the raw DataFrame and the load time and returns
the silver DataFrame with ``dwn_create_date`` appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import capitalize_first, ntz_literal, strip_leading_symbols
from marketlens.schemas import LOAD_TIME_COLUMN, RAW_SCHEMAS


def stamp_load_time(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Append the load time as a ``timestamp_ntz`` literal on every row."""
    return df.withColumn(LOAD_TIME_COLUMN, ntz_literal(loaded_at))


def _columns(raw_name: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[raw_name].fields]


def keep_first_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    ``row_number() == 1`` is planned with a partial window group limit before
    the shuffle, so a hot key sends at most one row per map task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _copy(raw: DataFrame, raw_name: str, loaded_at: dt.datetime) -> DataFrame:
    return stamp_load_time(raw.select(*_columns(raw_name)), loaded_at)


def clean_customers(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Customers are copied unchanged."""
    return _copy(raw, "shoppers", loaded_at)


def clean_order_items(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Order items are copied unchanged."""
    return _copy(raw, "order_lines", loaded_at)


def clean_payments(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Payments are copied unchanged from the payments export."""
    return _copy(raw, "order_payments", loaded_at)


def clean_sellers(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Sellers are copied unchanged."""
    return _copy(raw, "merchants", loaded_at)


def clean_category_translation(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The category translation is copied unchanged."""
    return _copy(raw, "category_names", loaded_at)


def clean_geolocation(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Strip the leading symbols and outer spaces of city names; keep every point."""
    cols = [strip_leading_symbols("geolocation_city").alias(c) if c == "geolocation_city" else F.col(c)
            for c in _columns("geo_points")]
    return stamp_load_time(raw.select(*cols), loaded_at)


def clean_orders(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Standardise the status: trimmed, first character upper case, the rest lower case."""
    cols = [capitalize_first("order_status").alias(c) if c == "order_status" else F.col(c)
            for c in _columns("purchase_orders")]
    return stamp_load_time(raw.select(*cols), loaded_at)


def review_preference() -> list[Column]:
    """Which version of a review wins: latest answer, latest creation, smallest order id."""
    return [
        F.col("review_answer_timestamp").desc_nulls_last(),
        F.col("review_creation_date").desc_nulls_last(),
        F.col("order_id").asc_nulls_first(),
        F.col("review_score").asc_nulls_first(),
        F.col("review_comment_title").asc_nulls_first(),
        F.col("review_comment_message").asc_nulls_first(),
    ]


def dedupe_reviews(raw: DataFrame) -> DataFrame:
    """One row per non-NULL review id: the latest answer, then the latest creation,
    then the smallest order id; remaining columns break exact ties."""
    return keep_first_per_key(
        raw.select(*_columns("order_reviews")).where(F.col("review_id").isNotNull()),
        "review_id",
        review_preference(),
    )


def clean_reviews(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    return stamp_load_time(dedupe_reviews(raw), loaded_at)


PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def clean_products(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """One row per product id, the heaviest version; defaults fill the gaps.

    A NULL category becomes ``Uncategorized`` (an empty one stays empty) and a NULL
    measure becomes 0.
    """
    order = [F.col("product_weight_g").desc_nulls_last()] + [
        F.col(c).asc_nulls_first()
        for c in _columns("catalog_products")
        if c not in ("product_id", "product_weight_g")
    ]
    kept = keep_first_per_key(raw.where(F.col("product_id").isNotNull()), "product_id", order)
    out = kept.select(
        "product_id",
        F.coalesce("product_category_name", F.lit("Uncategorized")).alias("product_category_name"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in PRODUCT_MEASURES],
    )
    return stamp_load_time(out, loaded_at)


CLEANERS = {
    "customers": clean_customers,
    "geolocation": clean_geolocation,
    "orders": clean_orders,
    "order_items": clean_order_items,
    "payments": clean_payments,
    "reviews": clean_reviews,
    "products": clean_products,
    "sellers": clean_sellers,
    "category_translation": clean_category_translation,
}
