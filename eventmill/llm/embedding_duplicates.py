"""Find near-duplicate vectors with Euclidean p-stable LSH, verified by exact cosine similarity.

Based on Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable
distributions". On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance.
Vectors share a bucket in a hash table if several quantised Gaussian projections all match;
independent tables raise the recall to a target. A pair is counted only in the first table where it
collides, so tasks emit counts and spanning edges rather than all pairs.

Near-duplicates create hot buckets in every table. Those close enough to their centroid form a
clique, whose edges are counted from its size; only pairs with other vectors are compared in tiles.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.llm.cliques import find_cliques
from eventmill.llm.components import (
    connected_components,
    min_component_ids,
    with_labels,
)
from eventmill.llm.runtime import (
    ScratchStorage,
    make_arrow_udf,
    build_bigint_batch,
    map_groups,
)
from eventmill.llm.words import GOLDEN_GAMMA, to_list_array, mix64, lengths_to_offsets

# Quantisation bin width, as a multiple of the maximum distance between matching unit vectors.
BUCKET_WIDTH = 6.0
# Unrelated high-dimensional unit vectors are nearly orthogonal.
ORTHOGONAL_DISTANCE = math.sqrt(2)
MIN_PROJECTIONS = 8


def collision_probability(distance: float, width: float) -> float:
    """Return the collision probability of one quantised Gaussian projection at ``distance``."""
    ratio = width / distance
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


@dataclass(frozen=True)
class StableHashes:
    """An LSH family of ``tables`` hashes, each combining ``projections`` bins of size ``width``."""

    width: float
    projections: int
    tables: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> "StableHashes":
        """Choose enough projections to separate unrelated vectors and tables to meet ``recall``."""
        max_distance = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = min(BUCKET_WIDTH * max_distance, 2 * ORTHOGONAL_DISTANCE)
        required = -math.log(
            max(num_vectors, 1), collision_probability(ORTHOGONAL_DISTANCE, width)
        )
        projections = max(MIN_PROJECTIONS, math.ceil(required))
        table_recall = collision_probability(max_distance, width) ** projections
        return cls(
            width, projections, math.ceil(math.log(1 - recall, 1 - table_recall)), seed
        )

    def keys(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket key per table. Vectors of different lengths never collide."""
        lengths = pc.list_value_length(vectors).to_numpy()
        keys = np.repeat(lengths[:, None].astype(np.uint64), self.tables, axis=1)
        for length in np.unique(lengths):
            mask = lengths == length
            rng = np.random.default_rng([self.seed, length])
            points = _rescale(
                vectors.filter(mask).flatten().to_numpy().reshape(-1, length)
            )
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            for _ in range(self.projections):
                projected = points @ rng.standard_normal((length, self.tables))
                bins = np.floor(projected / self.width + rng.random(self.tables))
                keys[mask] = mix64(
                    keys[mask] * GOLDEN_GAMMA + bins.astype(np.int64).view(np.uint64)
                )
        return to_list_array(
            np.arange(len(vectors) + 1) * self.tables, keys.ravel().view(np.int64)
        )


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.9999,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding, label`` row.

    Two rows match if they have the same label and length and a double-precision cosine similarity
    of at least ``min_cosine``. A pair exactly at the threshold is found with probability
    ``recall``. ``component_id`` is the minimum id in the connected component, and that vector is
    marked as ``kept``.

    A row with a null id or label, or whose vector is null, empty, zero or contains a null or
    non-finite value, matches nothing and is kept. Duplicate rows count as one vector and share its
    result. Other columns are ignored. Identical vectors are deduplicated before comparison. Buckets
    of any size are compared exhaustively, in tiles of about twice ``tile_size`` vectors. Empty
    input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    spark = vectors.sparkSession
    scratch = ScratchStorage(spark, "near-vectors")
    rows = _with_digests(vectors)
    lsh = StableHashes.tuned(rows.count(), min_cosine, recall, seed)
    deduped = scratch.store(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
        .withColumn(
            "keys", make_arrow_udf(spark, lsh.keys, "array<bigint>")("embedding")
        )
    )
    buckets = scratch.store(_candidate_buckets(deduped))
    cliques = _find_bucket_cliques(
        deduped, buckets.filter(F.col("size") > tile_size), min_cosine, scratch
    )
    members = deduped.join(cliques.select("digest", "clique"), "digest", "left")
    tile_edges = map_groups(
        _tiles(members, buckets, tile_size, scratch)
        .join(deduped, "digest")
        .drop("digest"),
        "tile",
        partial(_compare_tiles, min_cosine),
        "id bigint, reached bigint, links bigint",
    )
    edges = scratch.store(tile_edges.union(cliques.select(*tile_edges.columns)))
    labels = connected_components(edges.select("id", "reached"), scratch)
    match_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    results = ScratchStorage(spark, "vector-groups").store(
        with_labels(deduped.select("digest", "id", "copies"), labels)
        .join(match_counts, "id", "left")
        .selectExpr(
            "digest", "label AS root", "copies - 1 + coalesce(links, 0) AS n_links"
        )
    )
    scratch.clear()
    component_id = F.coalesce("root", "vec_id")
    return rows.join(results, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add a ``digest`` of the label and vector, or null for rows that are invalid for matching."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = F.expr("vec_id IS NOT NULL AND label IS NOT NULL") & is_finite
    digest = F.unhex(F.md5(F.to_json(F.struct("label", "embedding"))))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return rows.withColumn("digest", F.when(is_valid & is_nonzero, digest))


def _assign_buckets(vectors: DataFrame) -> DataFrame:
    """Explode to one row per vector and hash ``table``, adding the ``bucket`` id."""
    entries = vectors.select("*", F.posexplode("keys").alias("table", "key"))
    return entries.withColumn("bucket", F.xxhash64("label", "table", "key"))


def _candidate_buckets(deduped: DataFrame) -> DataFrame:
    """Return the ``size`` and minimum member hash (``leader``) of buckets with candidate pairs."""
    first_key = F.col("keys")[0]
    # A bucket in a later table has no new pairs if all its members collided in the first table.
    has_new_pairs = (F.min("table") == 0) | (F.min(first_key) != F.max(first_key))
    return (
        _assign_buckets(deduped)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min(F.xxhash64("digest")).alias("leader"),
            has_new_pairs.alias("has_new_pairs"),
        )
        .filter("size > 1 AND has_new_pairs")
        .drop("has_new_pairs")
    )


def _find_bucket_cliques(
    deduped: DataFrame,
    hot_buckets: DataFrame,
    min_cosine: float,
    scratch: ScratchStorage,
) -> DataFrame:
    """Find cliques in ``hot_buckets``, grouping vectors by their minimum bucket ``leader``.

    Near-duplicates end up in one group because they all collide with that leader in some table.
    """
    if hot_buckets.isEmpty():
        return deduped.selectExpr(
            "digest", "id", "id clique", "id reached", "id links"
        ).limit(0)
    members = _assign_buckets(deduped).join(hot_buckets, "bucket")
    groups = members.groupBy("digest").agg(F.min("leader").alias("crowd"))
    return find_cliques(
        deduped.drop("keys", "label").join(groups, "digest"), min_cosine, scratch
    )


def _tiles(
    members: DataFrame, buckets: DataFrame, tile_size: int, scratch: ScratchStorage
) -> DataFrame:
    """Split each bucket into chunks, and create one tile per chunk and per pair of chunks.

    A bucket's largest clique is its ``core``. Core chunks are paired only with non-core chunks.
    """
    entries = _assign_buckets(members).select("digest", "clique", "table", "bucket")
    largest_cliques = (
        entries.dropna(subset="clique")
        .groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "clique")).alias("largest"))
    )
    core_size = F.coalesce("largest.count", F.lit(0))
    layouts = scratch.store(
        buckets.join(largest_cliques, "bucket", "left")
        .filter(F.col("size") > core_size)
        .select(
            "bucket",
            F.col("largest.clique").alias("core"),
            F.ceil(core_size / tile_size).alias("core_pieces"),
            F.ceil((F.col("size") - core_size) / tile_size).alias("loose_pieces"),
        )
    )
    in_core = F.expr("clique = core")
    non_core_chunks = F.col("loose_pieces")
    salt = F.xxhash64("digest")
    chunk_id = F.when(in_core, non_core_chunks + F.pmod(salt, "core_pieces")).otherwise(
        F.pmod(salt, non_core_chunks)
    )
    num_tiles = F.when(in_core, non_core_chunks).otherwise(
        non_core_chunks + F.col("core_pieces")
    )
    replicated = entries.join(layouts, "bucket").select(
        "*",
        chunk_id.alias("piece"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
    )
    tile = F.xxhash64(
        "bucket", F.least("piece", "partner"), F.greatest("piece", "partner")
    )
    side = F.signum(F.col("piece") - F.col("partner")).cast("tinyint")
    return replicated.select(
        "digest", "clique", "table", tile.alias("tile"), side.alias("side")
    )


def _compare_tiles(
    min_cosine: float, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    """Return each matched vector's minimum reachable id and number of new matches, per tile."""
    ids, copies, tables, sides = (
        batch[n].to_numpy() for n in ("id", "copies", "table", "side")
    )
    labels = batch["label"].dictionary_encode().indices.to_numpy()
    cliques = batch["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    cliques = np.where(cliques < 0, -1 - np.arange(len(ids)), cliques)
    keys = batch["keys"].flatten().to_numpy().reshape(len(ids), -1)
    values = batch["embedding"].flatten().to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(batch["embedding"]).to_numpy())
    results = []
    for tile in tiles:
        size = tile.stop - tile.start
        lower = np.flatnonzero(sides[tile] <= 0)
        upper = np.flatnonzero(sides[tile] >= 0)
        earlier_keys = keys[tile, : tables[tile.start]]
        is_candidate = (earlier_keys[lower, None] != earlier_keys[upper]).all(axis=2)
        is_candidate &= labels[tile][lower, None] == labels[tile][upper]
        is_candidate &= cliques[tile][lower, None] != cliques[tile][upper]
        if not sides[tile.start]:
            is_candidate &= lower[:, None] < upper
        if not is_candidate.any():
            continue
        points = _rescale(
            values[offsets[tile.start] : offsets[tile.stop]].reshape(size, -1)
        )
        norms = np.linalg.norm(points, axis=1)
        cosines = points[lower] @ points[upper].T / (norms[lower, None] * norms[upper])
        left, right = np.nonzero(is_candidate & (cosines >= min_cosine))
        left, right = lower[left], upper[right]
        match_counts = np.bincount(left, copies[tile][right], size)
        match_counts = (
            match_counts + np.bincount(right, copies[tile][left], size)
        ).astype(np.int64)
        component_ids = min_component_ids(ids[tile], left, right)
        has_match = match_counts > 0
        results.append(
            (ids[tile][has_match], component_ids[has_match], match_counts[has_match])
        )
    return build_bigint_batch(results, "id", "reached", "links")


def _rescale(points: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so that squaring cannot overflow."""
    points = points.astype(np.float64)
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
