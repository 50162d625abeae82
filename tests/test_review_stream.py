"""The review stream folds its changes into a whole table, also after a stop while it does so."""

from __future__ import annotations

import datetime as dt

from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources import files
from marketlens.streaming import streams

T = dt.datetime(2018, 1, 1)


def land(spark, folder, *reviews):
    rows = [(rid, "o1", score, None, None, T, T + dt.timedelta(days=day)) for rid, score, day in reviews]
    spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"]).coalesce(1).write.mode("append").parquet(folder)


def test_changes_are_folded(spark, scratch_dir):
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"

    def run():
        streams.start_review_dedup(spark, landing, f"{scratch_dir}/checkpoint", table, fold_every=2).awaitTermination()
        return {r.review_id: r.review_score for r in streams.read_review_table(spark, table).collect()}

    land(spark, landing, ("r1", 1, 1), ("r2", 2, 1))
    assert run() == {"r1": 1, "r2": 2} and not files.list_names(spark, f"{table}/base")
    land(spark, landing, ("r1", 5, 2))
    assert run() == {"r1": 5, "r2": 2} and files.list_names(spark, f"{table}/base") == ["upto=1"]
    assert spark.read.parquet(f"{table}/base/upto=1").count() == 2
    # A fold that stopped before its end leaves a folder without the marker of a whole table.
    files.mkdirs(spark, f"{table}/base/upto=3")
    land(spark, landing, ("r3", 3, 1), ("r2", 4, 0))
    assert run() == {"r1": 5, "r2": 2, "r3": 3}
    land(spark, landing, ("r3", 1, 9))
    assert run() == {"r1": 5, "r2": 2, "r3": 1} and streams._complete(spark, f"{table}/base") == [1, 3]
