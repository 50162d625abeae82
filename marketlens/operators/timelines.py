"""How orders, addresses and customer segments change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.operators.model import value_segment

#: Outer white space of any kind, no-break spaces included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """Per calendar day: open orders by the furthest step they had reached, and how many were overdue.

    An order is open from the day of its purchase to the day before its delivery.  Canceled
    and unavailable orders are left out, and so are delivered ones without a delivery time.
    Each order gives the days on which it enters and leaves a column; only their sums per day
    are added up in order.
    """
    status = F.coalesce(F.lower(F.regexp_replace("order_status", _OUTER_SPACE, "")), F.lit(""))
    undated = (status == "delivered") & F.col("order_delivered_customer_date").isNull()
    days = orders.where(~status.isin("canceled", "unavailable") & ~undated & F.col("order_purchase_timestamp").isNotNull()).select(
        F.to_date("order_purchase_timestamp").alias("bought"), F.to_date("order_approved_at").alias("approved"),
        F.to_date("order_delivered_carrier_date").alias("handed"), F.to_date("order_delivered_customer_date").alias("delivered"),
        F.date_add(F.to_date("order_estimated_delivery_date"), 1).alias("late"),
    )
    never = F.lit(None).cast("date")
    spans = {  # first day in the column, and first day no longer in it
        "awaiting_approval": (F.col("bought"), F.least("approved", "handed", "delivered")),
        "awaiting_handover": (F.when(F.col("approved").isNotNull(), F.greatest("bought", "approved")), F.least("handed", "delivered")),
        "in_transit": (F.when(F.col("handed").isNotNull(), F.greatest("bought", "handed")), F.least("delivered", never)),
        "overdue": (F.when(F.col("late").isNotNull(), F.greatest("bought", "late")), F.least("delivered", never)),
    }

    def changes(name: str, start: Column, end: Column) -> list[Column]:
        filled = start.isNotNull() & (end.isNull() | (end > start))
        return [F.struct(F.when(filled, day).alias("day"), F.lit(name).alias("step"), F.lit(n).alias("change")) for day, n in ((start, 1), (end, -1))]

    moves = days.select(F.inline(F.array(*[c for name, span in spans.items() for c in changes(name, *span)]))).where("day is not null")
    sums = moves.groupBy("day").agg(*[F.sum(F.when(F.col("step") == name, F.col("change"))).alias(name) for name in spans])
    calendar = days.agg(F.min("bought").alias("a"), F.max("bought").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = W.orderBy("day").rowsBetween(W.unboundedPreceding, W.currentRow)  # one row per day
    return calendar.join(sums, "day", "left").select("day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long").alias(name) for name in spans])


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person and unbroken run of orders from one zip prefix, with the time it was valid.

    Coming back to an earlier prefix starts a new version; another spelling of the city
    does not.  City and state are those of the run's last order.  The newest version has no end.
    """
    bought = orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at")).join(
        customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"), "customer_id"
    )
    in_order = W.partitionBy("customer_unique_id").orderBy("at", "order_id")
    zip_code = F.col("customer_zip_code_prefix")
    moved = (F.row_number().over(in_order) == 1) | ~zip_code.eqNullSafe(F.lag(zip_code).over(in_order))
    runs = bought.withColumn("_moved", moved.cast("int")).withColumn("version", F.sum("_moved").over(in_order.rowsBetween(W.unboundedPreceding, 0)).cast("int"))
    versions = runs.groupBy("customer_unique_id", "version").agg(
        F.first("customer_zip_code_prefix").alias("customer_zip_code"),
        F.max_by(F.struct("customer_city", "customer_state"), F.struct("at", "order_id")).alias("_last"),
        F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("orders"),
    )
    until = F.lead("valid_from").over(W.partitionBy("customer_unique_id").orderBy("version"))
    return versions.select(
        "customer_unique_id", "version", "customer_zip_code", "_last.customer_city", "_last.customer_state", "valid_from", until.alias("valid_to"), "orders"
    )


def segment_migration(fact: DataFrame) -> DataFrame:
    """Per month: persons by their value segment at the end of the month before and of this month.

    A segment counts only purchases up to that time.  ``from_segment`` is missing for persons
    who first bought in this month.  Each person has one row per month with purchases;
    the months between are made after the last shuffle by person, and summed up where they arise.
    """
    month = lambda at: F.year(at) * 12 + F.month(at) - 1
    start = lambda number: F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))
    per_order = fact.where("customer_unique_id is not null").groupBy("customer_unique_id", "order_id").agg(
        F.sum("item_price").alias("spend"), F.max("order_purchase_timestamp").alias("at")
    )
    per_month = per_order.groupBy("customer_unique_id", month("at").alias("month")).agg(
        F.sum("spend").alias("spend"), F.count(F.lit(1)).alias("orders"), F.max("at").alias("last")
    )
    person = W.partitionBy("customer_unique_id").orderBy("month")
    so_far = person.rowsBetween(W.unboundedPreceding, W.currentRow)
    states = per_month.select(
        "customer_unique_id", "month", F.lead("month").over(person).alias("until"),
        F.struct(F.sum("orders").over(so_far).alias("orders"), F.sum("spend").over(so_far).alias("spend"), "last").alias("now"),
    ).withColumn("before", F.lag("now").over(person))
    end = fact.where("customer_unique_id is not null").agg(month(F.max("order_purchase_timestamp")).alias("end"))  # one row
    months = states.crossJoin(F.broadcast(end)).withColumn("m", F.explode(F.sequence("month", F.coalesce(F.col("until") - 1, F.col("end")))))

    def segment(state: str, as_of: Column) -> Column:
        return value_segment(F.col(f"{state}.orders"), F.col(f"{state}.spend"), F.datediff(as_of, F.to_date(f"{state}.last")))

    first = F.col("m") == F.col("month")
    earlier = F.when(first & F.col("before").isNotNull(), segment("before", start(F.col("m")))).when(~first, segment("now", start(F.col("m"))))
    return months.groupBy(
        F.date_format(start(F.col("m")), "yyyy-MM").alias("month"), earlier.alias("from_segment"), segment("now", start(F.col("m") + 1)).alias("to_segment")
    ).agg(F.count(F.lit(1)).alias("customers"))
