"""Models: nearest-centre assignment, and held-out quality against simple baselines."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlens.plans import jobs


def test_kmeans_assigns_each_person_to_nearest_centre(spark, sf001):
    rows = jobs.rfm_kmeans_clusters(spark, sf001).collect()
    x = np.array([[r.recency, r.frequency, float(r.monetary)] for r in rows], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r.cluster for r in rows])
    centres = np.array([z[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    ids = sorted(set(labels))
    assert np.mean(np.array(ids)[nearest] == labels) > 0.98
    assert len(ids) == 5
    assert all(r.cluster_size == int((labels == r.cluster).sum()) for r in rows[:50])


def test_review_risk_beats_chance_on_held_out_orders(spark, sf001):
    scored = jobs.low_review_risk_model(spark, sf001)
    test = scored.where((F.col("split") == "test") & F.col("low_review").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="low_review").evaluate(test)
    assert test.count() > 100 and auc > 0.6


def test_ltv_model_beats_mean_on_held_out_persons(spark, sf001):
    scored = jobs.first_basket_ltv_model(spark, sf001)
    train_mean = scored.where(F.col("split") == "train").agg(F.avg("lifetime_spend")).first()[0]
    test = scored.where(F.col("split") == "test").collect()
    model_rmse = math.sqrt(sum((r.lifetime_spend - r.predicted_lifetime_spend) ** 2 for r in test) / len(test))
    mean_rmse = math.sqrt(sum((r.lifetime_spend - train_mean) ** 2 for r in test) / len(test))
    assert model_rmse < 0.8 * mean_rmse
