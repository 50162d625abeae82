"""Declared schemas of the marketplace source tables and of the warehouse layers.

Raw tables are read with these schemas so that a file with a drifting type fails
at the scan instead of deep inside a report.  Column names keep the source
spelling (``product_name_lenght``) because downstream users know them that way.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Raw export name -> declared schema.  The export names are what the loading jobs receive.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "geo_points": _schema(
        ("geolocation_zip_code_prefix", I),
        ("geolocation_lat", T.DecimalType(10, 8)),
        ("geolocation_lng", T.DecimalType(11, 8)),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "purchase_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_lines": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "catalog_products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "merchants": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "category_names": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Silver table name -> the raw export it is cleaned from.
SILVER_SOURCES: dict[str, str] = {
    "customers": "shoppers",
    "geolocation": "geo_points",
    "orders": "purchase_orders",
    "order_items": "order_lines",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "products": "catalog_products",
    "sellers": "merchants",
    "category_translation": "category_names",
}
SILVER_TABLES: tuple[str, ...] = tuple(SILVER_SOURCES)

GOLD_VIEWS: tuple[str, ...] = ("dim_customer", "fact_sales", "dim_review", "dim_seller", "dim_product")

LOAD_TIME_COLUMN = "dwn_create_date"

# Declared maximum string lengths of the source contract, in characters.
# None means unlimited.  Strings not listed here are declared with 50 characters.
DEFAULT_STRING_LENGTH = 50
DECLARED_LENGTHS: dict[tuple[str, str], int | None] = {
    ("shoppers", "customer_state"): 2,
    ("geo_points", "geolocation_state"): 2,
    ("merchants", "seller_state"): 2,
    ("order_reviews", "review_comment_title"): 200,
    ("order_reviews", "review_comment_message"): None,
    ("shoppers", "customer_city"): 100,
    ("geo_points", "geolocation_city"): 100,
    ("merchants", "seller_city"): 100,
    ("category_names", "product_category_name"): 100,
    ("category_names", "product_category_name_english"): 100,
    ("purchase_orders", "customer_id"): 100,
    ("order_lines", "order_id"): 100,
    ("order_lines", "product_id"): 100,
    ("order_lines", "seller_id"): 100,
}

# Primary keys and NOT NULL columns declared by the source contract.
PRIMARY_KEYS: dict[str, str] = {"shoppers": "customer_id"}
NOT_NULL: tuple[tuple[str, str], ...] = (("shoppers", "customer_id"), ("order_payments", "order_id"))


def declared_length(table: str, column: str) -> int | None:
    return DECLARED_LENGTHS.get((table, column), DEFAULT_STRING_LENGTH)


def string_columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
