"""Incremental versions of three batch jobs, as Structured Streaming queries.

Sources are folders of Parquet files that grow over time (a landing zone).
Every query keeps its progress in a checkpoint folder, so a restarted query
resumes after the last committed micro-batch.  Sinks are written per batch id
(``.../batch=<id>``): a retried batch rewrites only its own folder, which makes
the output exactly-once on top of Spark's at-least-once batch execution.

Late rows are never dropped: none of these results is final at any event time,
so no watermark is used and state is kept per key (order, review id, month);
at large scale run them with the RocksDB state store provider
(``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import capitalize_first
from marketlens.plans.warehouse import store
from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources import files


def _source(spark: SparkSession, name: str, folder: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(RAW_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _run(query_writer, available_now: bool) -> StreamingQuery:
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    return writer.start()


# ---------------------------------------------------------- order status counts


def start_order_status_counts(spark: SparkSession, orders_folder: str, checkpoint: str, sink: str,
                              files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Distinct orders per purchase day and cleaned status, kept up to date.

    Each batch writes the whole (small: days x statuses) result as a snapshot
    under ``sink/batch=<id>``; :func:`read_order_status_counts` reads the newest.
    """
    orders = _source(spark, "purchase_orders", orders_folder, files_per_batch)
    counts = (
        orders.where(F.col("order_id").isNotNull())
        .select(
            F.to_date("order_purchase_timestamp").alias("purchase_date"),
            capitalize_first("order_status").alias("order_status"),
            "order_id",
        )
        .dropDuplicates(["purchase_date", "order_status", "order_id"])
        .groupBy("purchase_date", "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        write_snapshot
    )
    return _run(writer, available_now)


def read_order_status_counts(spark: SparkSession, sink: str) -> DataFrame:
    snapshots = spark.read.parquet(sink)
    newest = snapshots.agg(F.max("batch").alias("batch"))
    return snapshots.join(F.broadcast(newest), "batch").select("purchase_date", "order_status", "orders")


# ---------------------------------------------------------------- review dedup

REVIEW_COLUMNS = [f.name for f in RAW_SCHEMAS["order_reviews"].fields]


def _review_rank_key() -> F.Column:
    """A struct whose minimum is the review version the silver table keeps.

    Latest answer, then latest creation (NULL earliest), then smallest order id
    (NULL first), then the other columns ascending: times are negated so that
    one ``min`` expresses the mixed directions.
    """
    latest_first = F.lit((1 << 63) - 1)

    def micros(c: str) -> F.Column:
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")

    return F.struct(
        F.coalesce(-micros("review_answer_timestamp"), latest_first).alias("a"),
        F.coalesce(-micros("review_creation_date"), latest_first).alias("c"),
        F.col("order_id"),
        F.col("review_score"),
        F.col("review_comment_title"),
        F.col("review_comment_message"),
        F.col("review_creation_date"),
        F.col("review_answer_timestamp"),
    )


def start_review_dedup(spark: SparkSession, reviews_folder: str, checkpoint: str, table: str,
                       files_per_batch: int = 1, available_now: bool = True, fold_every: int = 20) -> StreamingQuery:
    """Maintain the de-duplicated review table as review rows arrive.

    The state holds the winning version per review id.  In update mode each
    batch emits only the ids whose winner changed, appended to ``table`` as
    ``changes/batch=<id>``.  After every ``fold_every`` batches the changes are folded into
    a whole table, ``base/upto=<id>``, so readers meet that and a bounded number of changes.
    A fold that stops half-way is not read, and is written again with its batch.
    """
    reviews = _source(spark, "order_reviews", reviews_folder, files_per_batch)
    best = (
        reviews.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.min(_review_rank_key()).alias("w"))
        .select(
            "review_id",
            F.col("w.order_id").alias("order_id"),
            F.col("w.review_score").alias("review_score"),
            F.col("w.review_comment_title").alias("review_comment_title"),
            F.col("w.review_comment_message").alias("review_comment_message"),
            F.col("w.review_creation_date").alias("review_creation_date"),
            F.col("w.review_answer_timestamp").alias("review_answer_timestamp"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")
        if (batch_id + 1) % fold_every == 0:
            _current_reviews(spark, table, batch_id).write.mode("overwrite").parquet(f"{table}/base/upto={batch_id}")

    writer = best.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(writer, available_now)


def _complete(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the folders below ``folder`` that were written to their end."""
    return sorted(int(name.split("=")[1]) for name in files.list_names(spark, folder) if files.exists(spark, f"{folder}/{name}/_SUCCESS"))


def read_review_table(spark: SparkSession, table: str) -> DataFrame:
    """The current de-duplicated reviews: each id's row from its newest batch."""
    return _current_reviews(spark, table)


def _current_reviews(spark: SparkSession, table: str, folding: int | None = None) -> DataFrame:
    """The current reviews; a fold does not read what an earlier attempt at it has written."""
    upto = [i for i in _complete(spark, f"{table}/base") if folding is None or i < folding][-1:]
    later = [i for i in _complete(spark, f"{table}/changes") if not upto or i > upto[0]]
    parts = [(f"{table}/base/upto={i}", i) for i in upto] + [(f"{table}/changes/batch={i}", i) for i in later]
    if not parts:
        return spark.createDataFrame([], RAW_SCHEMAS["order_reviews"])
    rows = [spark.read.parquet(path).select(*REVIEW_COLUMNS, F.lit(i).alias("batch")) for path, i in parts]
    changes = reduce(DataFrame.unionByName, rows)
    newest = Window.partitionBy("review_id").orderBy(F.col("batch").desc())
    return (
        changes.withColumn("_n", F.row_number().over(newest))
        .where(F.col("_n") == 1)
        .select(*REVIEW_COLUMNS)
    )


# ------------------------------------------------------------- monthly revenue


def start_monthly_revenue(spark: SparkSession, lines_folder: str, orders: DataFrame, customers: DataFrame,
                          checkpoint: str, sink: str, files_per_batch: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Monthly revenue, accounts and persons while order lines stream in.

    Lines join the static orders (unknown orders never count) and accounts.  What a line
    needs of them is stored once at the start as a narrow table, so that a batch reads that
    alone; a small batch is broadcast to it, and no orders are shuffled.
    Each batch appends its revenue per month and its distinct (month, account)
    and (month, person) pairs; :func:`read_monthly_revenue` adds the revenue
    and counts the distinct pairs, so a month can gain lines in any later batch.
    """
    lines = _source(spark, "order_lines", lines_folder, files_per_batch)
    order_side = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        "customer_id",
        F.year("order_purchase_timestamp").alias("order_year"),
        F.month("order_purchase_timestamp").alias("order_month"),
    ).join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    joined = lines.select("order_id", "price").join(store(spark, order_side), "order_id")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.groupBy("order_year", "order_month").agg(F.sum("price").alias("revenue")).write.mode(
                "overwrite"
            ).parquet(f"{sink}/revenue/batch={batch_id}")
            batch.select("order_year", "order_month", "customer_id").where(
                F.col("customer_id").isNotNull()
            ).distinct().write.mode("overwrite").parquet(f"{sink}/accounts/batch={batch_id}")
            batch.select("order_year", "order_month", "customer_unique_id").where(
                F.col("customer_unique_id").isNotNull()
            ).distinct().write.mode("overwrite").parquet(f"{sink}/persons/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = joined.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(append)
    return _run(writer, available_now)


def read_monthly_revenue(spark: SparkSession, sink: str) -> DataFrame:
    keys = ["order_year", "order_month"]
    revenue = spark.read.parquet(f"{sink}/revenue").groupBy(*keys).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("total_sales_revenue")
    )
    accounts = spark.read.parquet(f"{sink}/accounts").groupBy(*keys).agg(
        F.countDistinct("customer_id").alias("total_order_transactions")
    )
    persons = spark.read.parquet(f"{sink}/persons").groupBy(*keys).agg(
        F.countDistinct("customer_unique_id").alias("total_unique_customers_active")
    )
    return (
        revenue.join(accounts, keys, "left")
        .join(persons, keys, "left")
        .select(
            F.col("order_year").cast("int").alias("order_year"),
            F.col("order_month").cast("int").alias("order_month"),
            "total_sales_revenue",
            F.coalesce("total_order_transactions", F.lit(0).cast("long")).alias("total_order_transactions"),
            F.coalesce("total_unique_customers_active", F.lit(0).cast("long")).alias("total_unique_customers_active"),
        )
    )
