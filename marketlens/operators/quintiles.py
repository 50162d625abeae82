"""Equal-frequency tiles over very large tables, without a single-partition window.

``ntile(n).over(Window.orderBy(...))`` moves every row into one task.  Here the
rows are range-partitioned on the full sort key (ties are broken by an id, so
even one value shared by a third of all rows spreads over many partitions);
each partition ranks its own rows, and the bucket sizes, one row per bucket,
give every bucket its offset.  The tile then follows from the global rank with
the same rule as ``ntile``: the first ``N mod n`` tiles hold one row more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import new_run_dir


def tile_of_rank(rank: Column, total: Column, n: int) -> Column:
    """The ``ntile(n)`` of 1-based ``rank`` among ``total`` rows."""
    q = (total / F.lit(n)).cast("long")
    m = total - q * n
    big = m * (q + 1)
    return (
        F.when(rank <= big, ((rank - 1) / (q + 1)).cast("long") + 1)
        .otherwise(m + ((rank - 1 - big) / F.greatest(q, F.lit(1))).cast("long") + 1)
        .cast("int")
    )


def global_rank(df: DataFrame, order: list[Column], name: str, buckets: int | None = None) -> DataFrame:
    """Append the 1-based position of each row in ``order`` (which must be total).

    Buckets and positions within them are stored once.  Range bounds come from a sample,
    which could differ if the offsets and the ranks were computed apart.
    The per-bucket offsets are one row per bucket, a size fixed by ``buckets``,
    so broadcasting them is safe.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    buckets = max(1, buckets)
    ranged = df.repartitionByRange(buckets, *order).withColumn("_bucket", F.spark_partition_id())
    local = Window.partitionBy("_bucket").orderBy(*order)
    path = new_run_dir(spark, "ranks")
    ranged.withColumn("_local", F.row_number().over(local)).write.parquet(path, compression="zstd")
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.col("_local") + F.col("_offset"))
        .drop("_bucket", "_local", "_offset")
    )


def add_tiles(df: DataFrame, key: str, specs: dict[str, list[Column]], n: int = 5,
              buckets: int | None = None) -> DataFrame:
    """Append one ``n``-tile column per entry of ``specs`` (tile name -> total order).

    Every ranking reads ``df`` itself (which must be stored), never the output of
    another ranking, so each range partitioning samples the same deterministic
    input; the ranks are then joined back by ``key``.
    """
    total = df.count()
    out = df
    for tile, order in specs.items():
        rank_col = f"_{tile}_rank"
        ranked = global_rank(df, order, rank_col, buckets).select(
            key, tile_of_rank(F.col(rank_col), F.lit(total).cast("long"), n).alias(tile)
        )
        out = out.join(ranked, key)
    return out


def approx_tiles(df: DataFrame, specs: dict[str, Column], n: int = 5, relative_error: float = 1e-4) -> DataFrame:
    """Tiles from approximate quantile boundaries: one pass, no sort of the rows.

    ``specs`` maps a tile name to an ascending numeric key (negate a metric to
    rank it descending).  Equal keys always share a tile.  The boundaries are
    ``n - 1`` values per key, computed with a bounded sketch.
    """
    probs = [i / n for i in range(1, n)]
    keys = {tile: key.cast("double") for tile, key in specs.items()}
    bounds_row = df.select(
        *[F.percentile_approx(k, probs, int(1 / relative_error)).alias(t) for t, k in keys.items()]
    ).first()
    out = df
    for tile, key in keys.items():
        bounds = bounds_row[tile] or []
        score = F.lit(1)
        for b in bounds:
            score = score + F.when(key > F.lit(float(b)), 1).otherwise(0)
        out = out.withColumn(tile, score.cast("int"))
    return out
