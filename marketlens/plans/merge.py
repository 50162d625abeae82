"""Merging a later delivery of the exports into silver tables that are already loaded.

A delivery holds new rows and new versions of known ones.  Only the keys that it names are
cleaned again; the result equals a full load of all deliveries.  Each merge is a run of its
own, published when all tables are complete.  It takes over the stored folders in which no
row changes, so a delivery of new orders writes those orders and little else.

The run also keeps a log of the deliveries merged so far.  A delivery that comes again is
found there and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleanse import CLEANERS
from marketlens.plans.loads import register_silver_views
from marketlens.plans.warehouse import now
from marketlens.schemas import LOAD_TIME_COLUMN, SILVER_SOURCES, SILVER_TABLES
from marketlens.sources.refresh import LayerStore, Run

#: What identifies a row.  Points and payments have no key, so delivered ones are always added.
KEYS = {
    "customers": ["customer_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "reviews": ["review_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_translation": ["product_category_name"],
}
#: Tables that keep one of several versions of a row, so earlier versions count as well.
ONE_VERSION = ("reviews", "products")
#: Folders of a table from which the next merge writes it anew as one.
MOST_FOLDERS = 30

MERGE_LOG = "delivery string, table_name string, rows_before bigint, rows_received bigint, rows_after bigint"


def _with_known_load_times(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """The cleaned rows; those that are stored in the same form keep the load time they have."""
    columns = [c for c in rows.columns if c != LOAD_TIME_COLUMN]
    times = known.groupBy(*columns).agg(F.min(LOAD_TIME_COLUMN).alias("_time"))
    times = times.select(*[F.col(c).alias(f"_{c}") for c in columns], "_time")
    same = [rows[c] == F.col(f"_{c}") if c in keys else rows[c].eqNullSafe(F.col(f"_{c}")) for c in columns]
    return rows.join(times, same, "left").select(*columns, F.coalesce("_time", LOAD_TIME_COLUMN).alias(LOAD_TIME_COLUMN))


def _folders_with(store: LayerStore, folders: list[str], touched: DataFrame, keys: list[str]) -> set[str]:
    """The folders that hold a row with one of the keys."""
    each = [store.read([folder]).select(*keys, F.lit(i).alias("_folder")) for i, folder in enumerate(folders)]
    rows = each[0]
    for more in each[1:]:
        rows = rows.unionByName(more)
    return {folders[row["_folder"]] for row in rows.join(touched, keys, "left_semi").select("_folder").distinct().collect()}


def _merge_table(base: Run, run: Run, name: str, earlier: DataFrame, delivered: DataFrame, loaded_at: dt.datetime) -> None:
    store, folders, keys = base.store, base.parts("silver", name), KEYS.get(name)
    if delivered.isEmpty():
        run.write("silver", name, None, kept=folders)
        return
    if keys is None:
        changed = set(folders) if len(folders) >= MOST_FOLDERS else set()
        rows = CLEANERS[name](delivered, loaded_at)
        rest = store.read(sorted(changed)) if changed else None
    else:
        touched = delivered.select(*keys).dropna().distinct()
        versions = delivered.unionByName(earlier.select(*delivered.columns).join(touched, keys, "left_semi")) if name in ONE_VERSION else delivered
        rows = CLEANERS[name](versions, loaded_at)
        changed = _folders_with(store, folders, touched, keys)
        if changed:
            rows = _with_known_load_times(rows, store.read(sorted(changed)).join(touched, keys, "left_semi"), keys)
        if len(folders) >= MOST_FOLDERS:
            changed = set(folders)
        rest = store.read(sorted(changed)).join(touched, keys, "left_anti") if changed else None
    if rest is not None:
        rows = rows.unionByName(rest)
    run.write("silver", name, rows, kept=[folder for folder in folders if folder not in changed])


def merge_delivery(spark: SparkSession, earlier: dict[str, DataFrame], delivery: dict[str, DataFrame], delivery_id: str,
                   store_root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Merge ``delivery`` into the current silver tables; one row per table with its row counts.

    ``earlier`` holds the raw exports of the deliveries loaded so far; only its reviews and
    products are read.  ``delivery_id`` names the delivery: one that was merged before
    returns its old counts and changes nothing.  A row whose key is known replaces the old
    one.  Added and replaced rows get the new load time, all others keep theirs.

    A merge that fails leaves the previous tables in place.  Started again after a stop, it
    keeps the tables that were complete.
    """
    store = LayerStore(spark, f"{store_root}/silver")
    base = store.current()
    if base is None:
        raise FileNotFoundError(f"no silver run published under {store_root}")
    columns = ["table_name", "rows_before", "rows_received", "rows_after"]
    merged = base.parts("log", "merges")
    if merged:
        known = store.read(merged).where(F.col("delivery") == delivery_id)
        if not known.isEmpty():
            return known.select(*columns)

    run = store.new_run(hashlib.sha256(f"{base.run_id}|{delivery_id}".encode()).hexdigest()[:24])
    log = []
    for name in SILVER_TABLES:
        source = SILVER_SOURCES[name]
        if run.parts("silver", name) is None:
            _merge_table(base, run, name, earlier[source], delivery[source], loaded_at or now())
        log.append((delivery_id, name, base.read("silver", name).count(), delivery[source].count(), run.read("silver", name).count()))
    run.write("log", "merges", spark.createDataFrame(log, MERGE_LOG).coalesce(1), kept=merged)
    run.publish()
    register_silver_views(spark, run)
    return spark.createDataFrame(log, MERGE_LOG).select(*columns)
