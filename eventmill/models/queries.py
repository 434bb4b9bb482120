"""Jobs that train each model on a dataset and generate predictions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.times import latest_time, shift, time_literal
from eventmill.models import propensity, segments
from eventmill.sources.datasets import load
from eventmill.sources.workspace import Workspace, checkpoint


def purchase_propensity_model(
    spark: SparkSession, data_dir: str, scoring_window: timedelta = timedelta(hours=96)
) -> DataFrame:
    """Train a conversion model on earlier requests and score the final ``scoring_window``."""
    requests = load(spark, data_dir, "feature_requests")
    events = load(spark, data_dir, "silver_events")
    features_df = checkpoint(propensity.request_features(requests, events))
    cutoff = shift(time_literal(latest_time(requests, "request_time")), -scoring_window)
    model_path = Workspace(spark, "propensity").path("model")
    propensity.train(features_df.filter(F.col("request_time") <= cutoff), model_path)
    scored = propensity.score(
        features_df.filter(F.col("request_time") > cutoff), model_path
    )
    return scored.select("request_id", "feature_type", "probability")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments and save the fitted scaler and centroids."""
    events = load(spark, data_dir, "silver_events")
    last_ingest = events.agg(F.max("ingestion_timestamp")).scalar()
    features_df = checkpoint(segments.build_segment_features(events, last_ingest))
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    model = segments.fit_segments(features_df)
    model.save(Workspace(spark, "segments").path("model"))
    return segments.assign_segments(features_df, model)
