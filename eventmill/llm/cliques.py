"""Find cliques in a cosine similarity graph without pairwise comparisons.

Angles obey the triangle inequality, so any two vectors within half the threshold angle of a common
centroid are linked. One exact cosine similarity per vector therefore covers all of their pairs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.containers import bind
from eventmill.llm.runtime import ScratchStorage
from eventmill.operators.joins import lookup_join

# Much larger than the rounding error of a cosine, so no pair below the threshold is included.
MARGIN = 1e-9


def find_cliques(
    clusters: DataFrame, min_cosine: float, scratch: ScratchStorage
) -> DataFrame:
    """Return the rows of ``clusters`` close enough to their cluster's centroid to form a clique.

    ``clusters`` has ``crowd`` (the cluster key), ``digest, id, copies`` and a finite, non-zero
    ``embedding``. The result has ``digest, id, clique``, ``reached`` (the clique's minimum id) and
    ``links`` (the total copies of its other members). Sums are partially aggregated before the
    shuffle and large clusters are salted.
    """
    normalized = scratch.store(
        clusters.withColumn("embedding", _normalize(F.col("embedding")))
    )
    centroids = scratch.store(
        normalized.select("crowd", F.posexplode("embedding").alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("crowd")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )
    centroid = F.col("centre")
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2)
    members = scratch.store(
        lookup_join(normalized, centroids, ["crowd"])
        .filter(
            _dot(F.col("embedding"), centroid)
            > (half_angle_cosine + MARGIN) * _norm(centroid)
        )
        .select("digest", "id", "copies", F.col("crowd").alias("clique"))
    )
    scratch.release(normalized, centroids)
    totals = members.groupBy("clique").agg(
        F.min("id").alias("reached"), F.sum("copies").alias("n")
    )
    members_with_totals = lookup_join(members, totals, ["clique"])
    cliques = scratch.store(
        members_with_totals.selectExpr(
            "digest", "id", "clique", "reached", "n - copies AS links"
        )
    )
    scratch.release(members)
    return cliques


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _norm(vector: Column) -> Column:
    return F.sqrt(_dot(vector, vector))


def _divide_by_scalar(vector: Column, divisor: Column) -> Column:
    return bind(divisor, lambda scalar: F.transform(vector, lambda x: x / scalar))


def _normalize(vector: Column) -> Column:
    """L2-normalize a vector, first scaling it to [-1, 1] so that squaring cannot overflow."""
    vector = vector.cast("array<double>")
    scaled = _divide_by_scalar(
        vector, F.greatest(F.array_max(vector), -F.array_min(vector))
    )
    return bind(scaled, lambda v: _divide_by_scalar(v, _norm(v)))
