"""Delivery promises hold for held-out orders, and don't depend on their delivery times."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from marketlens.operators import promises
from marketlens.plans import jobs


def test_promises_on_held_out_orders(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = jobs.delivery_promise_model(spark, root).toPandas()
    held = rows[rows["held_out"]]
    took, promised = held["delivery_days"].to_numpy(), held["promised_days"].to_numpy()
    cost = lambda days: np.where(took > days, 0.9 * (took - days), 0.1 * (days - took)).mean()
    assert rows["promised_days"].notna().all() and rows["order_id"].is_unique
    assert 0.18 < len(held) / rows["delivery_days"].notna().sum() < 0.22
    assert 0.85 <= (took <= promised).mean() <= 0.95
    assert cost(promised) <= 1.05 * cost(np.quantile(took, 0.9))


def test_held_out_times_change_no_promise(spark, odd):
    w = jobs.warehouse(spark, odd)
    features = promises.promise_features(w.orders, w.order_items, w.customers, w.sellers, w.geo_by_zip).cache()
    changed = features.withColumn("delivery_days", F.when(F.col("held_out"), 9_999.0).otherwise(F.col("delivery_days")))
    of = lambda rows: {r.order_id: r.promised_days for r in promises.delivery_promises(rows).collect()}
    assert of(features) == of(changed)
    assert {r.promised_days for r in promises.delivery_promises(features.where("delivery_days is null")).collect()} <= {promises.FIRST_PROMISE}
