"""Data-quality checks over the raw, silver and gold layers.

Each check reduces a table to a few counts with ordinary aggregates (one pass
per table, partial aggregation before any shuffle) and returns them as a small
DataFrame, so the checks run as distributed jobs however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import starts_with_symbol
from marketlens.schemas import (
    LOAD_TIME_COLUMN,
    NOT_NULL,
    PRIMARY_KEYS,
    RAW_TABLES,
    declared_length,
    string_columns,
)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by name as a balanced tree, so building the plan stays n log n, not n squared."""
    frames = list(frames)
    while len(frames) > 1:
        paired = [frames[i].unionByName(frames[i + 1]) for i in range(0, len(frames) - 1, 2)]
        if len(frames) % 2:
            paired.append(frames[-1])
        frames = paired
    return frames[0]


def _count_if(cond: Column) -> Column:
    """Rows where ``cond`` holds; 0, never NULL, on empty input."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


# ------------------------------------------------------------------ contracts


def contract_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the declared contract, per (table, column, rule); zero counts included.

    Rules: ``primary_key`` (rows whose key repeats, plus NULL keys),
    ``not_null`` and ``max_length`` (more characters than declared).
    """
    frames: list[DataFrame] = []
    for table in RAW_TABLES:
        df = raw[table]
        checks: list[tuple[str, str, Column]] = []
        for (t, col) in NOT_NULL:
            if t == table:
                checks.append((col, "not_null", _count_if(F.col(col).isNull())))
        for col in string_columns(table):
            limit = declared_length(table, col)
            if limit is not None:
                checks.append((col, "max_length", _count_if(F.length(col) > limit)))
        if checks:
            one = df.agg(*[c.alias(f"_{i}") for i, (_, _, c) in enumerate(checks)])
            frames.append(
                one.select(
                    F.explode(
                        F.array(
                            *[
                                F.struct(
                                    F.lit(table).alias("table_name"),
                                    F.lit(col).alias("column_name"),
                                    F.lit(rule).alias("rule"),
                                    F.col(f"_{i}").alias("violating_rows"),
                                )
                                for i, (col, rule, _) in enumerate(checks)
                            ]
                        )
                    ).alias("v")
                ).select("v.*")
            )
        if table in PRIMARY_KEYS:
            key = PRIMARY_KEYS[table]
            per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            bad = per_key.agg(
                F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0))
                .cast("long")
                .alias("violating_rows")
            )
            frames.append(
                bad.select(
                    F.lit(table).alias("table_name"),
                    F.lit(key).alias("column_name"),
                    F.lit("primary_key").alias("rule"),
                    "violating_rows",
                )
            )
    return union_all(frames)


# ------------------------------------------------------------- counts & keys


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table, every row counted."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
         for name, df in tables.items()]
    )


def duplicate_keys(df: DataFrame, keys: list[str], check_name: str) -> DataFrame:
    """Key values seen in more than one row, with their counts; NULL is a value."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    key_2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    return grouped.select(
        F.lit(check_name).alias("check_name"),
        F.col(keys[0]).cast("string").alias("key_1"),
        key_2.alias("key_2"),
        "occurrences",
    )


# ----------------------------------------------------------------- profiles


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _profile(df: DataFrame, table: str, columns: list[str], metrics: dict[str, str]) -> DataFrame:
    """One aggregate pass computing ``metrics`` (name -> SQL template over ``{c}``) for every
    column, unpivoted with ``stack`` into one row per column.

    The aggregate and the unpivot are each a single SQL expression list, which
    keeps plan construction cheap however many columns a table has.
    """
    aggs = [
        F.expr(template.format(c=_quote(c))).alias(f"{metric}__{i}")
        for i, c in enumerate(columns)
        for metric, template in metrics.items()
    ]
    one = df.agg(*aggs)
    items = ", ".join(
        ", ".join([_literal(c)] + [f"`{metric}__{i}`" for metric in metrics]) for i, c in enumerate(columns)
    )
    names = ", ".join(["column_name", *metrics])
    return one.selectExpr(f"stack({len(columns)}, {items}) AS ({names})").select(
        F.lit(table).alias("table_name"), "column_name", *metrics
    )


def null_profile(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """NULLs per column, in one aggregate pass."""
    cols = columns or [c for c in df.columns if c != LOAD_TIME_COLUMN]
    return _profile(df, table, cols, {"null_count": "count_if({c} IS NULL)"})


def whitespace_profile(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Values starting and values ending with U+0020, per column."""
    return _profile(
        df,
        table,
        columns,
        {"leading_space": "count_if(startswith({c}, ' '))", "trailing_space": "count_if(endswith({c}, ' '))"},
    )


def leading_symbol_count(df: DataFrame, column: str, stage: str) -> DataFrame:
    """Values holding a letter or digit whose first character is neither."""
    return df.agg(_count_if(starts_with_symbol(column)).alias("symbol_count")).select(
        F.lit(stage).alias("stage"), "symbol_count"
    )


def value_domain(df: DataFrame, column: str) -> DataFrame:
    """Distinct values with their length ignoring trailing spaces."""
    return df.select(F.col(column).alias("value")).distinct().select(
        F.lit(column).alias("column_name"),
        "value",
        F.length(F.rtrim("value")).cast("int").alias("value_length"),
    )


def range_profile(df: DataFrame, column: str, metric: str, lower: float, upper: float) -> DataFrame:
    """Minimum, maximum and out-of-bounds count of a numeric column."""
    v = F.col(column).cast("double")
    return df.agg(
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        _count_if((v < lower) | (v > upper)).alias("out_of_range"),
    ).select(
        F.lit(metric).alias("metric"),
        "min_value",
        "max_value",
        F.lit(float(lower)).alias("lower_bound"),
        F.lit(float(upper)).alias("upper_bound"),
        "out_of_range",
    )


def sign_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Negative and zero values per column; NULL counts in neither."""
    return _profile(
        df, "", columns, {"negative_count": "count_if({c} < 0)", "zero_count": "count_if({c} = 0)"}
    ).select("column_name", "negative_count", "zero_count")


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, check_name: str) -> DataFrame:
    """Distinct child keys missing from the parent, and child rows with a missing or NULL key.

    Written as an anti-join (the optimizer does not turn a left join plus
    ``IS NULL`` into one).
    """
    missing = child.select(key).join(parent.select(key).distinct(), key, "left_anti")
    return missing.agg(
        F.countDistinct(key).alias("missing_keys"),
        F.count(F.lit(1)).alias("affected_rows"),
    ).select(F.lit(check_name).alias("check_name"), "missing_keys", "affected_rows")


def review_orphan_trace(reviews: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Reviews with no order id, with an order id no item has, and with an unknown order."""
    with_id = reviews.select("order_id").where(F.col("order_id").isNotNull())
    no_items = with_id.join(order_items.select("order_id").distinct(), "order_id", "left_anti").agg(
        F.count(F.lit(1)).alias("no_items")
    )
    no_order = with_id.join(orders.select("order_id").distinct(), "order_id", "left_anti").agg(
        F.count(F.lit(1)).alias("no_order")
    )
    no_id = reviews.agg(_count_if(F.col("order_id").isNull()).alias("no_order_id"))
    return no_id.crossJoin(no_items).crossJoin(no_order).select("no_order_id", "no_items", "no_order")


def geo_coverage_gaps(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Customer zip prefixes without any geolocation point, with the persons there."""
    zips = geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).distinct()
    return (
        customers.where(F.col("customer_zip_code_prefix").isNotNull())
        .select(F.col("customer_zip_code_prefix").alias("zip_code_prefix"), "customer_unique_id")
        .join(zips, "zip_code_prefix", "left_anti")
        .groupBy("zip_code_prefix")
        .agg(F.countDistinct("customer_unique_id").alias("persons"))
    )


def order_count_mismatches(dim_customer: DataFrame, fact: DataFrame, n: int | None = 10) -> DataFrame:
    """Persons whose order count differs between the customer dimension and the fact.

    With ``n`` the first ``n`` persons by id (a distributed top-k); without, all of them.
    """
    dim = (
        dim_customer.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.max("total_orders_placed").alias("dimension_orders"))
    )
    fct = (
        fact.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.countDistinct("order_id").alias("fact_orders"))
    )
    mismatched = dim.join(fct, "customer_unique_id").where(F.col("dimension_orders") != F.col("fact_orders"))
    if n is None:
        return mismatched
    return mismatched.orderBy("customer_unique_id").limit(n)


def timeline_violations(fact: DataFrame) -> DataFrame:
    """Lines delivered before they were bought, out of all lines."""
    return fact.agg(
        _count_if(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")).alias("violations"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def date_coverage(df: DataFrame, column: str) -> DataFrame:
    return df.agg(
        _count_if(F.col(column).isNull()).alias("missing"),
        F.min(column).alias("earliest"),
        F.max(column).alias("latest"),
    )


def sales_baseline(fact: DataFrame) -> DataFrame:
    from marketlens.functions import exact_ratio

    return fact.agg(
        F.countDistinct("order_id").alias("distinct_orders"),
        F.count(F.lit(1)).alias("sales_lines"),
        F.sum("item_price").cast("decimal(20,2)").alias("total_revenue"),
        exact_ratio(F.sum("item_price"), F.count("item_price"), precision=20).alias("mean_item_price"),
    )


def key_volumes(fact: DataFrame) -> DataFrame:
    one = fact.agg(
        F.countDistinct("customer_unique_id").alias("customers"),
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("seller_id").alias("sellers"),
        F.count(F.lit(1)).alias("sales_lines"),
    )
    return one.unpivot([], ["customers", "products", "sellers", "sales_lines"], "metric", "value")


def null_rows(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders without a carrier hand-over time and products without a category."""
    o = orders.where(F.col("order_delivered_carrier_date").isNull()).select(
        F.lit("orders").alias("source"), F.col("order_id").alias("row_id"), "order_status"
    )
    p = products.where(F.col("product_category_name").isNull()).select(
        F.lit("products").alias("source"),
        F.col("product_id").alias("row_id"),
        F.lit(None).cast(T.StringType()).alias("order_status"),
    )
    return o.unionByName(p)
