"""The data-quality report: every silver and gold check reduced to one count.

Each check yields one row ``(check_name, observed, expected, status)``.  A check
with an expected count passes when the observed count equals it and fails
otherwise; an informational check only reports its count.

All checks on single rows of a table are counted in one pass over it.  Only
duplicates, orphans and comparisons between tables need passes of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import starts_with_symbol
from marketlens.operators import quality
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import GOLD_VIEWS, SILVER_TABLES

INFO = "info"

# Silver columns that may legitimately be NULL.
NULLABLE_SILVER = {
    ("orders", "order_approved_at"),
    ("orders", "order_delivered_carrier_date"),
    ("orders", "order_delivered_customer_date"),
    ("reviews", "review_comment_title"),
    ("reviews", "review_comment_message"),
}
# Gold columns that may legitimately be NULL.
NULLABLE_GOLD_PREFIXES = {
    "dim_customer": ("latest_", "lifetime_", "first_", "customer_lat", "customer_lng"),
    "fact_sales": ("order_delivered_customer_date",),
    "dim_review": ("product_id", "product_category_name_english", "order_id"),
    "dim_seller": ("seller_city", "seller_state"),
}
FREE_TEXT = ("review_comment_title", "review_comment_message")


def _stacked(one: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """A row per check ``(name, column, expected)`` from a frame of one row."""
    items = ", ".join(f"'{name}', CAST(`{column}` AS BIGINT), '{expected}'" for name, column, expected in checks)
    return one.selectExpr(f"stack({len(checks)}, {items}) AS (check_name, observed, expected)")


def _counted(df: DataFrame, checks: list[tuple[str, Column, str]]) -> DataFrame:
    """Rows where each condition holds, for all checks ``(name, condition, expected)`` in one pass."""
    one = df.agg(*[F.count_if(condition).alias(f"_{i}") for i, (_, condition, _) in enumerate(checks)])
    return _stacked(one, [(name, f"_{i}", expected) for i, (name, _, expected) in enumerate(checks)])


def _outside(column: str, lower: float, upper: float) -> Column:
    value = F.col(column).cast("double")
    return (value < lower) | (value > upper)


def _value_checks(table: str) -> list[tuple[str, Column, str]]:
    """Checks on the values of one silver table or gold view, besides NULLs and padding."""
    if table == "geolocation":
        return [
            ("leading_symbols:silver.geolocation.geolocation_city", starts_with_symbol("geolocation_city"), "0"),
            ("out_of_range:geolocation_lat", _outside("geolocation_lat", -33.75, 5.27), "0"),
            ("out_of_range:geolocation_lng", _outside("geolocation_lng", -73.99, -34.79), "0"),
        ]
    if table == "order_items":
        signs = [
            check for c in ("price", "freight_value")
            for check in ((f"negative:silver.order_items.{c}", F.col(c) < 0, "0"), (f"zero:silver.order_items.{c}", F.col(c) == 0, INFO))
        ]
        return [*signs, ("missing:silver.order_items.shipping_limit_date", F.col("shipping_limit_date").isNull(), "0")]
    if table == "orders":
        return [("orders_without_carrier_time", F.col("order_delivered_carrier_date").isNull(), INFO)]
    if table == "products":
        return [("products_without_category", F.col("product_category_name").isNull(), "0")]
    if table == "dim_customer":
        return [("out_of_range:lifetime_avg_review_score", _outside("lifetime_avg_review_score", 1, 5), "0")]
    if table == "fact_sales":
        return [
            ("out_of_range:avg_review_score", _outside("avg_review_score", 0, 5), "0"),
            ("delivered_before_purchase", F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"), "0"),
        ]
    return []


def _table_checks(df: DataFrame, layer: str, table: str, nullable: list[str]) -> DataFrame:
    """Row count, NULLs per column, padded strings of silver, and the value checks of one table."""
    checks = [(f"row_count:{layer}.{table}", F.lit(True), INFO)]
    for field in df.schema.fields:
        name, column = f"{layer}.{table}.{field.name}", F.col(field.name)
        if field.name == "dwn_create_date":
            continue
        checks.append((f"nulls:{name}", column.isNull(), INFO if field.name in nullable else "0"))
        if layer == "silver" and isinstance(field.dataType, T.StringType) and field.name not in FREE_TEXT:
            checks.append((f"leading_space:{name}", column.startswith(" "), "0"))
            checks.append((f"trailing_space:{name}", column.endswith(" "), "0"))
    return _counted(df, checks + _value_checks(table))


def quality_report(w: Warehouse) -> DataFrame:
    """All checks over the silver tables and gold views of ``w``."""
    rows: list[DataFrame] = []
    for t in SILVER_TABLES:
        df = w.silver(t)
        rows.append(_table_checks(df, "silver", t, [c for c in df.columns if (t, c) in NULLABLE_SILVER]))
    for v in GOLD_VIEWS:
        df = w.gold(v)
        rows.append(_table_checks(df, "gold", v, [c for c in df.columns if c.startswith(NULLABLE_GOLD_PREFIXES.get(v, ()))]))

    for name, table, keys, expected in (
        ("customers.customer_id", w.customers, ["customer_id"], "0"),
        ("customers.customer_unique_id", w.customers, ["customer_unique_id"], INFO),
        ("order_items.order_id+order_item_id", w.order_items, ["order_id", "order_item_id"], "0"),
        ("sellers.seller_id", w.sellers, ["seller_id"], "0"),
        ("dim_customer.customer_unique_id", w.dim_customer, ["customer_unique_id"], INFO),
        ("dim_review.order_id+product_id", w.dim_review, ["order_id", "product_id"], INFO),
    ):
        repeated = quality.duplicate_keys(table, keys, name).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("observed"))
        rows.append(_stacked(repeated, [(f"duplicate_rows:{name}", "observed", expected)]))
    for name, child, parent in (
        ("order_items.product_id->products", w.order_items, w.products),
        ("fact_sales.product_id->dim_product", w.fact_sales, w.dim_product),
    ):
        rows.append(_stacked(quality.orphan_keys(child, parent, "product_id", name), [(f"orphan_rows:{name}", "affected_rows", "0")]))
    trace = quality.review_orphan_trace(w.reviews, w.orders, w.order_items)
    rows.append(_stacked(trace, [(f"review_orphans:{c}", c, INFO) for c in ("no_order_id", "no_items", "no_order")]))
    for name, found in (
        ("unmapped_customer_zips", quality.geo_coverage_gaps(w.customers, w.geolocation)),
        ("order_count_mismatches", quality.order_count_mismatches(w.dim_customer, w.fact_sales, n=None)),
    ):
        rows.append(_counted(found, [(name, F.lit(True), INFO)]))

    return quality.union_all(rows).select(
        "check_name",
        "observed",
        "expected",
        F.when(F.col("expected") == INFO, F.lit(INFO))
        .when(F.col("observed") == F.col("expected").cast("long"), F.lit("pass"))
        .otherwise(F.lit("fail"))
        .alias("status"),
    )
