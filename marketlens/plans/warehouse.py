"""The warehouse as lazily composed DataFrames: raw exports, silver tables, gold views.

A :class:`Warehouse` holds one logical plan per table.  Nothing runs until a
report is acted on; each property is built once, so every report that reads the
same view shares one plan object and Spark can reuse its exchanges.  Only the
analytical dataset, which several reports read, is stored.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cleanse, model, reports
from marketlens.sources.tables import read_all_raw

# The reports' anchor date.
DEFAULT_AS_OF = dt.datetime(2018, 9, 3)


def now() -> dt.datetime:
    """Load time for a run: the current UTC wall clock, to the microsecond, without zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """Silver and gold layers over a set of raw (bronze) DataFrames."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], loaded_at: dt.datetime | None = None,
                 as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.raw = raw
        self.loaded_at = loaded_at or now()
        self.as_of = as_of
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, loaded_at: dt.datetime | None = None,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> "Warehouse":
        return cls(spark, read_all_raw(spark, root), loaded_at=loaded_at, as_of=as_of)

    @classmethod
    def from_silver(cls, spark: SparkSession, silver: dict[str, DataFrame], loaded_at: dt.datetime | None = None,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> "Warehouse":
        """A warehouse whose silver tables, and any gold views among them, are already stored (for example by a load job)."""
        wh = cls(spark, {}, loaded_at=loaded_at, as_of=as_of)
        for name, df in silver.items():
            wh.__dict__[name] = df
        return wh

    # ---------------------------------------------------------------- silver
    @cached_property
    def customers(self) -> DataFrame:
        return cleanse.clean_customers(self.raw["shoppers"], self.loaded_at)

    @cached_property
    def geolocation(self) -> DataFrame:
        return cleanse.clean_geolocation(self.raw["geo_points"], self.loaded_at)

    @cached_property
    def orders(self) -> DataFrame:
        return cleanse.clean_orders(self.raw["purchase_orders"], self.loaded_at)

    @cached_property
    def order_items(self) -> DataFrame:
        return cleanse.clean_order_items(self.raw["order_lines"], self.loaded_at)

    @cached_property
    def payments(self) -> DataFrame:
        return cleanse.clean_payments(self.raw["order_payments"], self.loaded_at)

    @cached_property
    def reviews(self) -> DataFrame:
        return cleanse.clean_reviews(self.raw["order_reviews"], self.loaded_at)

    @cached_property
    def products(self) -> DataFrame:
        return cleanse.clean_products(self.raw["catalog_products"], self.loaded_at)

    @cached_property
    def sellers(self) -> DataFrame:
        return cleanse.clean_sellers(self.raw["merchants"], self.loaded_at)

    @cached_property
    def category_translation(self) -> DataFrame:
        return cleanse.clean_category_translation(self.raw["category_names"], self.loaded_at)

    def silver(self, name: str) -> DataFrame:
        return getattr(self, name)

    # ------------------------------------------------------------------ gold
    @cached_property
    def geo_by_zip(self) -> DataFrame:
        return model.geo_by_zip(self.geolocation)

    @cached_property
    def payments_by_order(self) -> DataFrame:
        return model.payments_by_order(self.payments)

    @cached_property
    def reviews_by_order(self) -> DataFrame:
        return model.reviews_by_order(self.reviews)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return model.dim_customer(self.customers, self.orders, self.reviews, self.geolocation)

    @cached_property
    def dim_customer_latest(self) -> DataFrame:
        return model.dim_customer_latest(self.customers, self.orders, self.reviews, self.geolocation)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return model.fact_sales(self.order_items, self.orders, self.payments, self.reviews, self.customers)

    @cached_property
    def dim_review(self) -> DataFrame:
        return model.dim_review(self.reviews, self.orders, self.order_items, self.products,
                                self.category_translation)

    @cached_property
    def reviewed_items(self) -> DataFrame:
        """The review dimension without its texts, for reports that don't show them."""
        return self.dim_review.drop(*reports.REVIEW_TEXTS)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return model.dim_seller(self.sellers, self.geolocation)

    @cached_property
    def dim_product(self) -> DataFrame:
        return model.dim_product(self.products, self.category_translation)

    def gold(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def customer_lifecycle(self) -> DataFrame:
        return model.customer_lifecycle(self.fact_sales, self.as_of)

    @cached_property
    def value_segments(self) -> DataFrame:
        return model.value_segments(self.customer_lifecycle)

    @cached_property
    def recency_segments(self) -> DataFrame:
        return model.recency_segments(self.customer_lifecycle)

    # ------------------------------------------------------- stored datasets
    def stored(self, name: str) -> DataFrame:
        """Gold view ``name`` computed once and stored, for jobs that read it many times."""
        key = f"gold:{name}"
        if key not in self._stored:
            self._stored[key] = store(self.spark, self.gold(name))
        return self._stored[key]

    def keep(self, *names: str) -> None:
        """Store these views once; reports built from now on read the stored rows."""
        fresh = [name for name in names if f"gold:{name}" not in self._stored]
        for name in fresh:
            self.__dict__[name] = self.stored(name)
        for name in ("customer_lifecycle", "value_segments", "recency_segments"):  # built from other views
            if fresh and f"gold:{name}" not in self._stored:
                self.__dict__.pop(name, None)

    def with_stored_gold(self) -> "Warehouse":
        """A warehouse over the same silver whose gold views are stored once.

        Checks that read every view several times then scan stored rows instead
        of repeating each view's joins, and their plans stay shallow.
        """
        silver = {name: self.silver(name) for name in ("customers", "geolocation", "orders", "order_items",
                                                        "payments", "reviews", "products", "sellers",
                                                        "category_translation")}
        wh = Warehouse.from_silver(self.spark, silver, loaded_at=self.loaded_at, as_of=self.as_of)
        for name in ("dim_customer", "fact_sales", "dim_review", "dim_seller", "dim_product"):
            wh.__dict__[name] = self.stored(name)
        return wh

    def _analytical(self, dim_review: DataFrame) -> DataFrame:
        return reports.main_table(self.fact_sales, self.dim_customer, self.value_segments, self.dim_product,
                                  dim_review, self.dim_seller)

    def main_table(self) -> DataFrame:
        """The analytical dataset, stored once and reused by later reports."""
        if "main_table" not in self._stored:
            self._stored["main_table"] = store(self.spark, self._analytical(self.dim_review))
        return self._stored["main_table"]

    def main_rows(self, *columns: str, keep: bool = False) -> DataFrame:
        """The rows of the analytical dataset with these columns at least, for reports that show no review texts.

        Reports that read them once leave them unstored, so Spark computes only the columns
        they use.  ``keep`` stores these columns for reports that read them several times.
        """
        for name in ("main_table", "main_rows"):
            if name in self._stored and set(columns) <= set(self._stored[name].columns):
                return self._stored[name]
        rows = self._analytical(self.reviewed_items)
        if keep:
            rows = self._stored["main_rows"] = store(self.spark, rows.select(*columns))
        return rows


def store(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    The written table cuts the lineage: later reports scan its files instead of
    recomputing the joins behind it, and a lost executor costs a re-read, not a
    recomputation.  Each call writes a new folder under the cluster's
    ``spark.checkpoint.dir``.  Most columns are hexadecimal ids, which Zstandard
    halves and Spark's default codec leaves as they are.
    """
    from marketlens.session import new_run_dir

    path = new_run_dir(spark, "stored")
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)
