"""Models over the star schema, trained with Spark MLlib.

Features are built with DataFrame aggregates; fitting runs as distributed
MLlib jobs (k-means, logistic and linear regression iterate over partitions and
combine partial statistics), so nothing is gathered on the driver but the
fitted coefficients.  Train and test rows are split by a hash of the entity id,
which keeps the split stable across runs and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import days_between

SEED = 42


def holdout(key: str, test_share: float = 0.2) -> F.Column:
    """'test' for about ``test_share`` of the ids, by a hash of the id; 'train' otherwise."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(1000))
    return F.when(bucket < int(test_share * 1000), "test").otherwise("train")


# ------------------------------------------------------------- RFM cohorts


def rfm_kmeans_clusters(metrics: DataFrame, k: int = 5, max_iter: int = 40) -> DataFrame:
    """Persons clustered by k-means over standardised recency, frequency and monetary value.

    Returns each person's metrics, ``cluster`` and the distance to its centre
    in standardised units, with the cluster's size.
    """
    data = metrics.select(
        "customer_unique_id",
        "recency",
        "frequency",
        "monetary",
        F.col("recency").cast("double").alias("_r"),
        F.col("frequency").cast("double").alias("_f"),
        F.col("monetary").cast("double").alias("_m"),
    ).na.drop(subset=["_r", "_f", "_m"])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True),
            KMeans(featuresCol="_z", predictionCol="cluster", k=k, seed=SEED, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(data)
    centres = model.stages[-1].clusterCenters()
    centre_table = data.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    scored = model.transform(data).withColumn("_zs", vector_to_array("_z"))
    dist = F.sqrt(F.aggregate(
        F.zip_with("_zs", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    ))
    sizes = model.transform(data).groupBy(F.col("cluster").cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        scored.join(F.broadcast(centre_table), "cluster")
        .select(
            "customer_unique_id",
            "recency",
            "frequency",
            "monetary",
            F.col("cluster").cast("int").alias("cluster"),
            dist.alias("distance_to_centre"),
        )
        .join(F.broadcast(sizes), "cluster")
        .select("customer_unique_id", "recency", "frequency", "monetary", "cluster", "distance_to_centre", "cluster_size")
    )


# --------------------------------------------------------- low review risk


def order_features(fact: DataFrame, reviews_by_order: DataFrame) -> DataFrame:
    """One row per order: delivery delay, freight, price, items, and the low-review label."""
    per_order = fact.groupBy("order_id").agg(
        F.max(days_between("order_estimated_delivery_date", "order_delivered_customer_date")).alias("delay_days"),
        F.max(F.col("order_delivered_customer_date").isNull().cast("int")).alias("undelivered"),
        F.sum("freight_value").cast("double").alias("freight"),
        F.sum("item_price").cast("double").alias("price"),
        F.count(F.lit(1)).cast("double").alias("items"),
    )
    labels = reviews_by_order.select(
        "order_id", F.when(F.col("avg_review_score").isNotNull(), (F.col("avg_review_score") <= 2).cast("double"))
        .alias("low_review")
    )
    return per_order.join(labels, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("delay_days").cast("double"), F.lit(0.0)).alias("delay_days"),
        F.col("undelivered").cast("double").alias("undelivered"),
        "freight",
        "price",
        "items",
        "low_review",
        holdout("order_id").alias("split"),
    )


def low_review_risk_model(features: DataFrame) -> DataFrame:
    """Fit a logistic model of a review score of 2 or less on the training orders and score every order.

    ``risk`` is the fitted probability of a low review; ``low_review`` is the
    observed label (NULL for unreviewed orders), so held-out accuracy can be read
    from the ``test`` rows.
    """
    inputs = ["delay_days", "undelivered", "freight", "price", "items"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_x"),
            StandardScaler(inputCol="_x", outputCol="_z", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_z", labelCol="low_review", probabilityCol="_p", maxIter=100,
                               regParam=0.01),
        ]
    )
    train = features.where((F.col("split") == "train") & F.col("low_review").isNotNull())
    model = pipeline.fit(train)
    scored = model.transform(features)
    return scored.select(
        "order_id",
        *inputs,
        "low_review",
        "split",
        vector_to_array("_p")[1].alias("risk"),
        F.col("prediction").alias("predicted_low_review"),
    )


# ------------------------------------------------------- first basket LTV


def first_basket_features(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per person: the first basket's main category, price, freight and delivery days, and lifetime spend."""
    lines = fact.where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
    ).join(dim_product.select("product_id", "product_category"), "product_id", "left")
    lifetime = lines.groupBy("customer_unique_id").agg(F.sum("item_price").cast("double").alias("lifetime_spend"))
    first = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp")
    basket = lines.withColumn("_r", F.rank().over(first)).where(F.col("_r") == 1)
    per_person = basket.groupBy("customer_unique_id").agg(
        F.max_by(F.coalesce("product_category", F.lit("unknown")), F.struct("item_price", "product_id")).alias(
            "first_category"
        ),
        F.sum("item_price").cast("double").alias("basket_price"),
        F.sum("freight_value").cast("double").alias("basket_freight"),
        F.count(F.lit(1)).cast("double").alias("basket_items"),
        F.max(days_between("order_purchase_timestamp", "order_delivered_customer_date")).cast("double").alias(
            "delivery_days"
        ),
    )
    return per_person.join(lifetime, "customer_unique_id").select(
        "customer_unique_id",
        "first_category",
        "basket_price",
        "basket_freight",
        "basket_items",
        F.coalesce("delivery_days", F.lit(-1.0)).alias("delivery_days"),
        "lifetime_spend",
        holdout("customer_unique_id").alias("split"),
    )


def first_basket_ltv_model(features: DataFrame) -> DataFrame:
    """Fit lifetime spend on first-basket features for training persons; predict it for everyone.

    Test persons play the part of new persons: the model never saw them.
    """
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="first_category", outputCol="_cat", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_cat"], outputCols=["_cat_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["_cat_vec", "basket_price", "basket_freight", "basket_items", "delivery_days"],
                outputCol="_x",
            ),
            LinearRegression(featuresCol="_x", labelCol="lifetime_spend", predictionCol="predicted_lifetime_spend",
                             regParam=0.1, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(features.where(F.col("split") == "train"))
    return model.transform(features).select(
        "customer_unique_id",
        "first_category",
        "basket_price",
        "basket_freight",
        "basket_items",
        "delivery_days",
        "lifetime_spend",
        "split",
        "predicted_lifetime_spend",
    )
