"""Stored datasets of the reporting dashboards, all from one state of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.reports import DELIVERY_COLUMNS, RFM_COLUMNS
from marketlens.plans import jobs
from marketlens.plans.loads import store_root_for
from marketlens.sources.refresh import LayerStore

#: Datasets of each dashboard; each is the report of that name.
DASHBOARDS = {
    "Core Business KPIs": ("executive_kpis", "monthly_revenue", "price_band_performance"),
    "Retention & RFM Strategy": ("segment_summary", "rfm_scores"),
    "Geographic Insights": ("supply_demand_by_state", "city_density"),
    "Logistics & Sentiment": ("delivery_vs_review", "delivery_outliers", "category_sentiment"),
}
LAYER = "dashboards"


def _store(spark: SparkSession, root: str) -> LayerStore:
    return LayerStore(spark, f"{store_root_for(spark, root)}/{LAYER}")


def dashboard_publish(spark: SparkSession, root: str) -> DataFrame:
    """Store every dataset and publish them together; one row per dataset with its row count.

    Readers see the previous datasets until all new ones are complete.  If a report fails, or
    the exports change before the last one is stored, this raises and publishes nothing.
    """
    run, state, log = _store(spark, root).new_run(), jobs.exports_state(spark, root), []
    shared = jobs.warehouse(spark, root)
    shared.keep("fact_sales", "reviewed_items")  # nearly every report reads them
    shared.main_rows(*{*RFM_COLUMNS, *DELIVERY_COLUMNS}, keep=True)
    for dashboard, datasets in DASHBOARDS.items():
        for dataset in datasets:
            log.append((dashboard, dataset, run.write(LAYER, dataset, getattr(jobs, dataset)(spark, root)).rows))
    if jobs.exports_state(spark, root) != state:
        raise RuntimeError(f"the exports under {root} changed while the dashboards were stored")
    run.publish()
    return spark.createDataFrame(log, "dashboard string, dataset string, row_count bigint")


def read_dashboards(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All datasets of the newest complete run, by name."""
    run = _store(spark, root).current()
    if run is None:
        raise FileNotFoundError(f"no dashboards published for {root}")
    return {dataset: run.read(LAYER, dataset) for datasets in DASHBOARDS.values() for dataset in datasets}
