"""Delivery promises: days within which a new order arrives with 90% probability."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import days_between
from marketlens.operators.behaviour import _micros
from marketlens.operators.learning import holdout
from marketlens.operators.places import distance_km

PROBABILITY = 0.9
#: Groups of orders with like expected times, at most, and training orders that each needs.
GROUPS, LEAST_ORDERS = 20, 200
#: Promise while no delivery is known.
FIRST_PROMISE = 30.0
_INPUTS = ("planned_days", "km", "unplaced", "items", "freight")


def promise_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per order: what is known at purchase, the days it took, and whether it is held out."""
    places = geo.select(F.col("zip_code_prefix").alias("zip"), F.col("lat").cast("double"), F.col("lng").cast("double"))
    at = lambda rows, zip_code, side: rows.join(places.select(F.col("zip").alias(zip_code), F.col("lat").alias(f"lat_{side}"), F.col("lng").alias(f"lng_{side}")), zip_code, "left")
    buyers = at(customers.select("customer_id", "customer_zip_code_prefix"), "customer_zip_code_prefix", "a")
    senders = at(sellers.select("seller_id", "seller_zip_code_prefix"), "seller_zip_code_prefix", "b")
    sent = items.join(senders, "seller_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("freight_value").alias("freight"), F.max(F.struct("seller_id", "lat_b", "lng_b")).alias("sender")
    )
    km = distance_km(F.col("lat_a"), F.col("lng_a"), F.col("sender.lat_b"), F.col("sender.lng_b"))
    number = lambda value: F.coalesce(value.cast("double"), F.lit(0.0))
    took = _micros("order_purchase_timestamp", "order_delivered_customer_date").cast("double") / 86_400_000_000
    return orders.join(buyers, "customer_id", "left").join(sent, "order_id", "left").select(
        "order_id", took.alias("delivery_days"), number(days_between("order_purchase_timestamp", "order_estimated_delivery_date")).alias("planned_days"),
        number(km).alias("km"), km.isNull().cast("double").alias("unplaced"), number(F.col("items")).alias("items"), number(F.col("freight")).alias("freight"),
        (took.isNotNull() & (holdout("order_id") == "test")).alias("held_out"),
    )


def delivery_promises(features: DataFrame) -> DataFrame:
    """``order_id, delivery_days, promised_days, held_out`` per order.

    A linear model of the training orders' delivery days groups orders by their expected
    time; each group promises the 90th percentile of its own training orders.  Held-out
    orders are in no model, boundary or percentile.
    """
    past = features.where("delivery_days is not null and not held_out")
    known = past.count()
    if not known:
        return features.select("order_id", "delivery_days", F.lit(FIRST_PROMISE).alias("promised_days"), "held_out")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(_INPUTS), outputCol="_x"),
        LinearRegression(featuresCol="_x", labelCol="delivery_days", predictionCol="_expected", regParam=0.01),
    ]).fit(past)
    groups = max(1, min(GROUPS, known // LEAST_ORDERS))
    bounds = sorted(set(model.transform(past).approxQuantile("_expected", [i / groups for i in range(1, groups)], 0.001))) if groups > 1 else []
    splits = [-float("inf"), *(bounds or [0.0]), float("inf")]
    grouped = Bucketizer(splits=splits, inputCol="_expected", outputCol="_group").transform(model.transform(features))
    late = F.percentile_approx("delivery_days", PROBABILITY, 10_000)
    train = grouped.where("delivery_days is not null and not held_out")
    promises = train.groupBy("_group").agg(late.alias("_promise"))  # at most GROUPS rows
    overall = past.agg(late.alias("d")).first()["d"]
    return grouped.join(F.broadcast(promises), "_group", "left").select(
        "order_id", "delivery_days", F.coalesce("_promise", F.lit(overall)).alias("promised_days"), "held_out"
    )
