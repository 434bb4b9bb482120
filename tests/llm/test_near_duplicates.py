"""Test the Chosen Path similarity join and connected components against brute-force references."""

import re
from itertools import combinations, pairwise
from random import Random

import pytest

from eventmill.llm import near_duplicates, prefixes
from eventmill.llm.components import connected_components
from eventmill.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from eventmill.llm.prefixes import prefix_nodes
from eventmill.llm.queries import near_duplicate_documents
from eventmill.llm.runtime import ScratchStorage
from tests.llm.support import (
    LONG_TEXT,
    collect_by_id,
    reference_connected_components,
    create_numbered_documents,
    generate_text,
)
from tests.support import sort_rows, collect_tuples


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {b" ".join(words[start : start + width]) for start in starts}


def reference_duplicate_groups(texts, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = (
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if 5 * min(len(left_set), len(right_set))
        >= 4 * max(len(left_set), len(right_set), 1)
        and 9 * len(left_set & right_set) >= 4 * (len(left_set) + len(right_set))
    )
    roots = reference_connected_components(shingle_sets, edges)
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_query_matches_all_pairs_reference(spark, typical_data, corpus):
    expected = reference_duplicate_groups(collect_by_id(corpus, "text"), 4)
    assert collect_tuples(near_duplicate_documents(spark, typical_data)) == expected


@pytest.mark.usefixtures("cluster_like")
def test_handles_oversized_nodes_chains_and_pairs_at_threshold(spark):
    variants = [
        apply_random_edits(generate_text("crowd", 150), seed, 1 + seed % 4)
        for seed in range(240)
    ]
    boilerplate = [
        f"{generate_text('shared', 60)} {generate_text(seed, 25)}"
        for seed in range(100)
    ]
    chain = [generate_text("chain", 100)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    # 12 words give 8 shingles; 14 give 10 (exactly at the Jaccard threshold) and 15 give 11 (below it).
    boundary_pairs = [
        generate_text(f"pair{n}", num_words)
        for n in range(20)
        for num_words in (12, 14 + n % 2)
    ]
    texts = [
        *variants,
        *boilerplate,
        *chain,
        *boundary_pairs,
        "A b",
        "a\tB",
        "É",
        "é",
        "a\xa0b",
    ]
    Random(0).shuffle(texts)
    groups_df = near_duplicate_groups(
        create_numbered_documents(spark, texts), ChosenPathConfig(leaf_size=32)
    )
    assert collect_tuples(groups_df) == reference_duplicate_groups(
        dict(enumerate(texts)), 5
    )


def test_finds_pair_at_threshold_among_documents_with_shared_boilerplate(spark):
    def build_text(prefix, num_unique_words):
        unique_words = (f"{prefix}-{i}" for i in range(num_unique_words))
        return " ".join([*(f"shared{i}" for i in range(44)), *unique_words])

    # The boilerplate has 40 shingles, so only the pair reaches 0.8 similarity. The first trees all split the pair.
    distractors = [build_text(f"crowd{n}", 10) for n in range(120)]
    pair = [build_text(f"pair{n}", 5) for n in (397, 2232)]
    groups_df = near_duplicate_groups(
        create_numbered_documents(spark, [*distractors, *pair]),
        ChosenPathConfig(leaf_size=16),
    )
    assert collect_by_id(groups_df.filter("NOT kept"), "component_id") == {121: 120}


def test_tile_replication_is_bounded_with_shared_boilerplate(spark, monkeypatch):
    original_tiles = near_duplicates._tiles
    row_counts = []

    def spy_tiles(nodes_df, config):
        row_counts.append(original_tiles(nodes_df, config).count())
        assert sum(row_counts) < 30 * len(texts)
        return original_tiles(nodes_df, config)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    boilerplate = " ".join(f"shared{i}" for i in range(104))
    unique_word_counts = [20] * 200 + [12, 13]
    texts = [
        boilerplate + "".join(f" {n}-{i}" for i in range(k))
        for n, k in enumerate(unique_word_counts)
    ]
    groups_df = near_duplicate_groups(
        create_numbered_documents(spark, texts), ChosenPathConfig(leaf_size=16)
    )
    assert collect_by_id(groups_df.filter("NOT kept"), "component_id") == {201: 200}


@pytest.mark.parametrize("percent", [50, 80])
def test_similar_sets_share_a_prefix_node(spark, percent):
    shingle_sets = [
        set(Random(seed).sample(range(-6, 6), 1 + seed % 11)) for seed in range(300)
    ]
    shingle_sets = [
        hashes | {100 + n} if n % 3 == 0 else hashes
        for n, hashes in enumerate(shingle_sets)
    ]
    rows = [
        (n // 2, bytes([n % 2]), sorted(hashes))
        for n, hashes in enumerate(shingle_sets)
    ]
    shingles_df = spark.createDataFrame(
        rows, "id long, digest binary, shingles array<long>"
    )
    nodes = set(
        collect_tuples(
            prefix_nodes(shingles_df, percent, ScratchStorage(spark, "test"))
        )
    )
    for (i, left_set), (j, right_set) in combinations(enumerate(shingle_sets), 2):
        if 100 * len(left_set & right_set) >= percent * len(left_set | right_set):
            assert any(
                {(node, i // 2), (node, j // 2)} <= nodes
                for node in left_set & right_set
            )


def create_shingles_df(spark, shingle_sets):
    rows = [(doc_id, b"", sorted(hashes)) for doc_id, hashes in enumerate(shingle_sets)]
    return spark.createDataFrame(rows, "id long, digest binary, shingles array<long>")


def test_boilerplate_shingles_are_not_joined_per_document(spark, monkeypatch):
    original_lookup_join = prefixes.lookup_join
    row_counts = []

    def spy_lookup_join(df, *args):
        row_counts.append(df.count())
        return original_lookup_join(df, *args)

    monkeypatch.setattr(prefixes, "lookup_join", spy_lookup_join)
    unique_shingle_counts = [20] * 200 + [12, 13]
    shingle_sets = [
        {*range(-100, 0), *range(20 * n, 20 * n + k)}
        for n, k in enumerate(unique_shingle_counts)
    ]
    nodes_df = prefix_nodes(
        create_shingles_df(spark, shingle_sets), 80, ScratchStorage(spark, "test")
    )
    assert collect_tuples(nodes_df) == [(-1, 200), (-1, 201)]
    assert sum(row_counts) <= sum(unique_shingle_counts)


def test_prefix_nodes_are_independent_of_shingle_list_size(spark):
    shingle_sets = [Random(seed).sample(range(-9, 9), seed % 15) for seed in range(200)]
    shingles_df = create_shingles_df(
        spark, [hashes + [100 + n] * (n % 2) for n, hashes in enumerate(shingle_sets)]
    )
    empty_list_nodes, partial_list_nodes, full_list_nodes = (
        collect_tuples(
            prefix_nodes(shingles_df, 60, ScratchStorage(spark, "test"), size)
        )
        for size in (0, 11, 99)
    )
    assert empty_list_nodes == partial_list_nodes == full_list_nodes != []


def test_oversized_node_without_rare_shingles_is_split_further(spark):
    words = [f"word{n}" for n in range(16)]
    texts = [" ".join(Random(seed).sample(words, 9)) for seed in range(100)]
    config = ChosenPathConfig(shingle_words=1, leaf_size=24)
    groups_df = near_duplicate_groups(create_numbered_documents(spark, texts), config)
    assert collect_tuples(groups_df) == reference_duplicate_groups(
        dict(enumerate(texts)), 1
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    shuffled_ids = Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_ids),
        *((999, leaf) for leaf in range(200, 900)),
    ]
    edges_df = spark.createDataFrame([*edges, (5, 5), (1, 0)], "one long, other long")
    labels = collect_by_id(
        connected_components(edges_df, ScratchStorage(spark, "test")), "label", "id"
    )
    expected = reference_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert labels == {
        vertex: root for vertex, root in expected.items() if vertex != root
    }


def test_handles_edge_case_rows(odd_docs):
    groups = collect_tuples(near_duplicate_groups(odd_docs))
    assert [row for row in groups if not row[3]] == [(7, 56, 6, False)]
    assert {
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (None, 0, None, True),
    } < set(groups)
    assert groups.count((6, 56, 6, True)) == 2
    assert (8, len(shingles(LONG_TEXT, 5)), 8, True) in groups


def test_drop_near_duplicates_preserves_columns_and_removes_duplicate_rows(
    odd_docs, no_docs
):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected_ids = [None, None, -10, 1, 2, 3, 4, 5, 6, 8, 9]
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert drop_near_duplicates(no_docs).collect() == []


def test_higher_recall_requires_more_trees():
    assert (
        1
        == ChosenPathConfig(percent=100).trees
        < ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1)
