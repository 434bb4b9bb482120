"""Behavioural user segmentation by activity, purchases and recency."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.numeric import floor_div
from eventmill.functions.times import HOUR, micros, micros_between
from eventmill.gold.users import user_metrics

SEGMENT_FEATURES = ("total_events", "total_purchases", "idle_hours")
MAX_IDLE_HOURS = 720


def build_segment_features(events: DataFrame, as_of: Column) -> DataFrame:
    """Compute ``SEGMENT_FEATURES`` per user. Users with no event time get ``MAX_IDLE_HOURS``."""
    idle_hours = F.least(
        floor_div(micros_between("last_active", as_of), micros(HOUR)),
        F.lit(MAX_IDLE_HOURS),
    )
    metrics = user_metrics(events.filter(F.col("user_id").isNotNull()))
    return metrics.withColumn("idle_hours", F.greatest(idle_hours, F.lit(0))).select(
        "user_id", *SEGMENT_FEATURES
    )


def fit_segments(features_df: DataFrame, k: int = 5, seed: int = 0) -> PipelineModel:
    """Standardise the log-transformed features and fit k-means with ``k`` segments.

    Many users share a feature vector, so k-means runs on distinct vectors weighted by user count.
    """
    scaler = StandardScaler(withMean=True, inputCol="logs", outputCol="features")
    scaler_model = scaler.fit(_with_log_features(features_df))
    points = _with_log_features(
        features_df.groupBy(*SEGMENT_FEATURES).agg(F.count("*").alias("users"))
    )
    # The default block solver fails on data with fewer distinct points than segments.
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=50,
        solver="row",
        weightCol="users",
        predictionCol="segment",
    )
    return Pipeline(stages=[scaler_model, kmeans]).fit(points)


def assign_segments(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each user to the ``segment`` with the nearest centroid."""
    return model.transform(_with_log_features(features_df)).select(
        *features_df.columns, "segment"
    )


def _with_log_features(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, SEGMENT_FEATURES)))
    )
