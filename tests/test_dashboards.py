"""Dashboards are stored together, and a failed run keeps the previous ones."""

from __future__ import annotations

import pytest

from compare import multiset
from marketlens.plans import dashboards, jobs


def test_dashboards_are_published_as_one(spark, sf001, monkeypatch):
    rows = lambda df: multiset(df.columns, df.collect(), df.columns)
    log = {r.dataset: r.row_count for r in dashboards.dashboard_publish(spark, sf001).collect()}
    stored = dashboards.read_dashboards(spark, sf001)
    assert len(log) == 10 == len(stored)
    for name, table in stored.items():
        assert rows(table) == rows(getattr(jobs, name)(spark, sf001)) and table.count() == log[name]

    def fails(*_):
        raise RuntimeError("made-up fault of a report")

    monkeypatch.setattr(jobs, "category_sentiment", fails)  # the last one
    before = dashboards._store(spark, sf001).current().run_id
    with pytest.raises(RuntimeError):
        dashboards.dashboard_publish(spark, sf001)
    monkeypatch.undo()
    states = iter(["before", "after"])
    monkeypatch.setattr(jobs, "exports_state", lambda *_: next(states, "x"))
    monkeypatch.setattr(dashboards, "DASHBOARDS", {})
    with pytest.raises(RuntimeError, match="changed"):
        dashboards.dashboard_publish(spark, sf001)
    assert dashboards._store(spark, sf001).current().run_id == before


def test_dashboards_compute_the_sales_fact_once(spark, small_exports):
    dashboards.dashboard_publish(spark, small_exports)
    stored = jobs.warehouse(spark, small_exports)._stored
    assert {"gold:fact_sales", "gold:reviewed_items", "main_rows"} <= set(stored) and "main_table" not in stored
