"""Approximate queries against exact brute-force answers on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from marketlens.plans import jobs


def test_approx_persons_within_five_percent(spark, sf001):
    w = jobs.warehouse(spark, sf001)
    approx = {(r.order_year, r.order_month): r for r in jobs.approx_persons_by_month(spark, sf001).collect()}
    exact = (
        w.fact_sales.where(F.col("order_purchase_timestamp").isNotNull())
        .join(w.dim_customer_latest.select("customer_unique_id", "customer_state"), "customer_unique_id", "left")
        .groupBy(F.year("order_purchase_timestamp").alias("y"), F.month("order_purchase_timestamp").alias("m"))
        .agg(F.countDistinct("customer_unique_id").alias("p"), F.countDistinct("customer_state").alias("s"))
        .collect()
    )
    close = 0
    for r in exact:
        a = approx[(r.y, r.m)]
        ok_p = abs(a.approx_active_customers - r.p) <= 0.05 * r.p
        ok_s = abs(a.approx_states - r.s) <= 0.05 * r.s
        close += ok_p and ok_s
        if r.p == 0:
            assert a.approx_active_customers == 0
    assert close >= 0.95 * len(exact)


def test_approx_percentiles_have_near_ranks(spark, sf001):
    w = jobs.warehouse(spark, sf001)
    lines = w.fact_sales.join(w.dim_product.select("product_id", "product_category"), "product_id", "left")
    prices = defaultdict(list)
    for r in lines.select("product_category", "item_price").collect():
        if r.item_price is not None:
            prices[r.product_category].append(r.item_price)
    for r in jobs.approx_price_percentiles(spark, sf001).collect():
        values = sorted(prices[r.product_category])
        n = len(values)
        for q, got in ((0.5, r.p50_price), (0.9, r.p90_price)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r.product_category, q)


def test_approx_rfm_scores_share_ties_and_track_exact(spark, sf001):
    exact = {r.customer_unique_id: r for r in jobs.rfm_scores(spark, sf001).collect()}
    approx = jobs.approx_rfm_scores(spark, sf001).collect()
    assert len(approx) == len(exact)
    by_value = defaultdict(set)
    for r in approx:
        by_value[("m", r.monetary)].add(r.m_score)
        e = exact[r.customer_unique_id]
        assert (r.recency, r.frequency, r.monetary) == (e.recency, e.frequency, e.monetary)
        assert abs(r.m_score - e.m_score) <= 1
    assert all(len(s) == 1 for s in by_value.values())
