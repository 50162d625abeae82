"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from marketlens.schemas import RAW_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("D", v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("F", round(v, 9))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("D", Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def multiset(cols: list[str], rows, keep: list[str]) -> Counter:
    idx = [cols.index(c) for c in keep]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same(spark_df, root: str, sql: str, ignore: tuple[str, ...] = ("dwn_create_date",)) -> None:
    s_cols = [c for c in spark_df.columns if c not in ignore]
    d_cols, d_rows = duck_rows(root, sql)
    assert sorted(s_cols) == sorted(c for c in d_cols if c not in ignore), (s_cols, d_cols)
    s_rows = [tuple(r[c] for c in s_cols) for r in spark_df.collect()]
    left = multiset(s_cols, s_rows, s_cols)
    right = multiset(d_cols, d_rows, s_cols)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(
            f"{sum(left.values())} spark rows vs {sum(right.values())} SQL rows\n"
            f"only in spark: {only_spark}\nonly in SQL: {only_duck}"
        )
