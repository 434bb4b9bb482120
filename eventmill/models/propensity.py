"""Conversion propensity model trained on point-in-time features."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.features.history import features_as_of
from eventmill.functions.times import seconds_between
from eventmill.models.classifier import fit_classifier, with_probability

FEATURES = ("last_action", "staleness")


def request_features(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Add the type and age of the user's latest event within a day, for training and scoring."""
    joined = features_as_of(requests, events)
    age_minutes = seconds_between("event_time", "request_time") / 60
    return joined.select(
        *requests.columns,
        F.col("event_type").alias("feature_type"),
        F.concat_ws(":", F.lit("type"), "event_type").alias("last_action"),
        F.round(F.log10(1 + age_minutes), 1).alias("staleness"),
    )


def train(features_df: DataFrame, model_path: str) -> None:
    """Fit on the ``request_features`` rows whose ``converted`` is 0 or 1, and save the model."""
    converted = F.col("converted")
    labelled = features_df.filter(converted.isin(0, 1)).withColumn(
        "converted", converted == 1
    )
    fit_classifier(labelled, FEATURES, "converted").save(model_path)


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``probability`` of conversion to ``request_features`` rows."""
    return with_probability(features_df, PipelineModel.load(model_path))
