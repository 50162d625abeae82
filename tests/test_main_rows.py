"""Reports that show no review texts read the analytical dataset without them."""

from __future__ import annotations

from compare import multiset
from marketlens.operators.reports import REVIEW_TEXTS
from marketlens.plans import jobs
from marketlens.plans.warehouse import Warehouse


def rows(df):
    return multiset(df.columns, df.collect(), df.columns)


def test_rows_without_texts_equal_the_dataset(spark, small_exports):
    narrow = Warehouse.from_root(spark, small_exports).main_rows()
    assert not set(REVIEW_TEXTS) & set(narrow.columns)
    assert narrow.count() == 6  # both reviews of a merged unit, and the other order, for each zip prefix
    assert rows(narrow) == rows(Warehouse.from_root(spark, small_exports).main_table().drop(*REVIEW_TEXTS))


def test_yearly_sales_do_not_store_the_dataset(spark, small_exports, monkeypatch):
    warehouse = Warehouse.from_root(spark, small_exports)
    monkeypatch.setattr(jobs, "warehouse", lambda *_: warehouse)
    lazy = rows(jobs.category_yoy(spark, small_exports))
    assert not warehouse._stored
    warehouse.main_table()
    assert rows(jobs.category_yoy(spark, small_exports)) == lazy


def test_profiles_store_the_lifecycle_but_not_the_dataset(spark, small_exports, monkeypatch):
    warehouse = Warehouse.from_root(spark, small_exports)
    monkeypatch.setattr(jobs, "warehouse", lambda *_: warehouse)
    profiles = jobs.customer_profile(spark, small_exports).select("customer_unique_id", "total_spend", "value_segment")
    assert "main_table" not in warehouse._stored and "gold:customer_lifecycle" in warehouse._stored
    segments = Warehouse.from_root(spark, small_exports).value_segments.toDF("customer_unique_id", "total_spend", "n", "days", "months", "value_segment")
    expected = rows(segments.where("customer_unique_id is not null").select(*profiles.columns))
    assert rows(profiles.where("value_segment is not null")) == expected
