"""Segment customers by review count, mean rating and mean helpful votes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.plans.parallel import run_concurrently
from shelfloom.plans.staging import stage, stage_with_metrics

# A standard deviation below this is floating-point noise on a constant feature.
_ZERO_SPREAD_TOLERANCE = 1e-12


def _feature_columns() -> list[Column]:
    helpfulness = F.log1p(F.greatest("mean_helpful", F.lit(0.0)))
    return [F.log("review_count"), F.col("mean_rating"), helpfulness]


def segment_customers(
    reviews: DataFrame, num_segments: int = 6, num_restarts: int = 3
) -> DataFrame:
    """Return one row per customer with a ``segment`` from k-means on standardized features.

    Most customers have few reviews and identical features, so the model is trained on distinct
    points weighted by customer count. The lowest-cost of ``num_restarts`` seeded runs is kept.
    """
    customers = stage_with_metrics(
        reviews.groupBy("customer_id").agg(
            F.count("*").alias("review_count"),
            F.avg("rating").alias("mean_rating"),
            F.avg("helpful").alias("mean_helpful"),
        ),
        means=F.array(*map(F.avg, _feature_columns())),
        spreads=F.array(*map(F.stddev_pop, _feature_columns())),
    )
    if not customers.count:
        return customers.rows.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev > _ZERO_SPREAD_TOLERANCE else F.lit(0.0)
        for feature, mean, stddev in zip(
            _feature_columns(), customers.metrics["means"], customers.metrics["spreads"]
        )
    ]
    customer_points = customers.rows.withColumn("point", F.array(*scaled_features))
    features = array_to_vector("point")
    weighted_points = stage(customer_points.groupBy("point").count()).withColumn(
        "features", features
    )
    estimators = {
        seed: KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=0.005
        )
        for seed in range(num_restarts)
    }
    fit_jobs = {
        seed: partial(estimator.fit, weighted_points)
        for seed, estimator in estimators.items()
    }
    models = run_concurrently(reviews.sparkSession, fit_jobs).values()
    best_model = min(
        models, key=lambda model: model.summary.trainingCost
    ).setPredictionCol("segment")
    return best_model.transform(customer_points.withColumn("features", features)).drop(
        "point", "features"
    )
