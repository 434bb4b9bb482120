"""Test p-stable LSH against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from eventmill.llm import embedding_duplicates
from eventmill.llm.embedding_duplicates import StableHashes, near_duplicate_vectors
from eventmill.llm.runtime import map_groups
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import sort_rows, collect_tuples

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def create_embeddings_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row, strict=True)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    )


@pytest.mark.usefixtures("cluster_like")
def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((60, 32))
    # A third of the rows cluster around one centroid, many just above or below the threshold.
    vectors = centroids[[0] * 200 + [*rng.integers(60, size=340)]]
    vectors = vectors + rng.standard_normal(vectors.shape) * rng.uniform(
        0.03, 0.17, (540, 1)
    )
    vectors = np.vstack([vectors, np.repeat(vectors[:2], 30, axis=0)])
    labels = rng.choice([1, 1, 1, 2], len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    # Use a very high recall: thousands of pairs are near the threshold and all must be found.
    result_df = near_duplicate_vectors(
        create_embeddings_df(spark, rows), recall=1 - 1e-7, tile_size=40
    )
    assert collect_tuples(result_df) == sort_rows(expected)


@pytest.mark.usefixtures("cluster_like")
def test_dense_cluster_counts_are_exact_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tile_row_counts = []

    def spy_map_groups(tiles, *args):
        tile_row_counts.append(tiles.count())
        return map_groups(tiles, *args)

    monkeypatch.setattr(embedding_duplicates, "map_groups", spy_map_groups)
    centroid = rng.standard_normal(32)
    # Near duplicates with two labels, outliers on both sides of the threshold and exact duplicates.
    noise = np.concatenate([np.full(3000, 0.004), rng.uniform(0.025, 0.05, 20)])[
        :, None
    ]
    vectors = centroid / np.linalg.norm(centroid) + noise * rng.standard_normal(
        (len(noise), 32)
    )
    vectors = np.vstack([vectors, vectors[:50]])
    labels = rng.choice([1, 1, 1, 2], len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = np.arange(len(vectors))
    while (
        (next_roots := np.where(adjacency, roots, len(vectors)).min(axis=1)) != roots
    ).any():
        roots = next_roots
    expected = [
        (i, adjacency[i].sum() - 1, root, i == root)
        for i, root in enumerate(roots.tolist())
    ]
    vectors[60], vectors[61] = vectors[60] * 1e300, vectors[61] * 1e-300
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    result_df = near_duplicate_vectors(
        create_embeddings_df(spark, rows), recall=1 - 1e-7, tile_size=40
    )
    assert collect_tuples(result_df) == sort_rows(expected)
    num_tables = StableHashes.tuned(len(vectors), 0.98, 1 - 1e-7).tables
    assert sum(tile_row_counts) < 2 * num_tables * len(vectors)


def test_collision_rate_at_threshold_matches_target_recall():
    rng = np.random.default_rng(2)
    angle = math.acos(0.98)
    planes = np.linalg.qr(rng.standard_normal((4000, 64, 2)))[0]
    hashes = StableHashes.tuned(10**6, min_cosine=0.98, recall=0.9)
    base_keys, similar_keys, orthogonal_keys = (
        np.array(hashes.keys(pa.array((planes @ direction).tolist())).to_pylist())
        for direction in ([1, 0], [math.cos(angle), math.sin(angle)], [0, 1])
    )
    assert (base_keys == similar_keys).any(axis=1).mean() == pytest.approx(
        0.91, abs=0.04
    )
    assert (base_keys == orthogonal_keys).any(axis=1).mean() < 0.001


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(23, [1.0, 2.0], 2), (24, [-1.0, -2.0], 1), (None, [1.0, 2.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    duplicates = [(30, 2, 30, True)] * 2 + [(31, 2, 30, False), (32, 2, 30, False)]
    assert collect_tuples(
        near_duplicate_vectors(create_embeddings_df(spark, rows))
    ) == sort_rows(singletons + duplicates)
    assert near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []
