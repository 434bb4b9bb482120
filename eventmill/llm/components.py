"""Connected components: distributed over a Spark edge table, or local to one small tile."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.llm.runtime import ScratchStorage


def connected_components(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return ``(id, label)`` for each non-root vertex; ``label`` is its component's minimum id.

    ``edges`` has two id columns. In each iteration, every vertex takes its smallest neighbour as
    its parent. Parent edges are shortcut to the grandparent, and other edges are moved to the
    parents of both endpoints (Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components"), so the edge count never grows and path lengths halve. No adjacency lists are
    collected: minima are aggregated before the shuffle, and both sides of the joins are
    materialized so that Spark can split skewed partitions.
    """
    edges = _canonicalize_edges(edges, *map(F.col, edges.columns))
    has_extra = True
    while True:
        # Once only parent edges remain, each vertex has just one, so skip the aggregation.
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("low"))
        parents = (
            scratch.store(min_neighbours) if has_extra else edges.select("high", "low")
        )
        updates = parents.withColumn("extra", F.lit(False))
        if has_extra:
            extra_edges = edges.join(parents.toDF("high", "parent"), "high").filter(
                "low != parent"
            )
            updates = updates.union(extra_edges.select("parent", "low", F.lit(True)))
        updates = updates.join(parents.toDF("low", "above"), "low", "left")
        flags = F.col("extra"), F.col("above").isNotNull().alias("skipped")
        next_edges = scratch.store(
            _canonicalize_edges(
                updates, F.col("high"), F.coalesce("above", "low"), *flags
            )
        )
        scratch.release(edges, parents)
        edges = next_edges
        has_extra, has_shortcut = edges.agg(F.max("extra"), F.max("skipped")).first()
        if not (has_extra or has_shortcut):
            return edges.select(F.col("high").alias("id"), F.col("low").alias("label"))


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join the component ``label`` on ``id``, defaulting to the id itself."""
    return df.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))


def local_roots(num_vertices: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest index in each vertex's component, given the edges ``(left, right)``."""
    roots = np.arange(num_vertices)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def min_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each vertex's component. Edges are index pairs into ``ids``."""
    roots = local_roots(len(ids), left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.filter(src != dst).select(*endpoints, *extra_cols)
