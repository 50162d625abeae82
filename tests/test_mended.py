"""Exact means and ranks, renewed results after a change of files, and failed publication."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import trunc_mean
from marketlens.operators.quintiles import add_tiles
from marketlens.plans import jobs
from marketlens.schemas import RAW_TABLES
from marketlens.sources import files


def test_integer_mean_is_truncated_not_rounded(spark):
    rows = spark.createDataFrame([(29_999_999, 10_000_000), (-3, 2), (3, 2), (0, 5), (7, 0)], "total long, n long")
    assert [r[0] for r in rows.select(trunc_mean("total", "n")).collect()] == [2, -1, 1, 0, None]


def test_tiles_do_not_depend_on_exchange_reuse(spark, scratch_dir):
    spark.range(120_000).select("id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("value")).write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = add_tiles(rows, "id", {"tile": [F.col("value"), F.col("id")]}, buckets=4)
        expected = rows.select("id", F.ntile(5).over(Window.orderBy("value", "id")).alias("expected"))
        assert got.join(expected, "id").where("tile <> expected").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_changed_exports_give_new_results(spark, sf001, scratch_dir):
    for name in RAW_TABLES:
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    before = jobs.warehouse(spark, f"file://{scratch_dir}")
    assert jobs.warehouse(spark, f"file://{scratch_dir}") is before
    os.unlink(f"{scratch_dir}/merchants.parquet")
    spark.read.parquet(f"{sf001}/merchants.parquet").limit(3).write.parquet(f"{scratch_dir}/merchants")
    assert jobs.clean_sellers(spark, f"file://{scratch_dir}").count() == 3
