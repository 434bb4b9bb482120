"""Near-duplicate text detection with a Chosen Path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join". Each tree
recursively buckets documents by MinHash tokens sampled at random per node. Similar sets tend to
share a node, small nodes are compared exhaustively, and independent trees raise recall to a target.
Texts that share a long passage rarely separate, while their path count doubles every few levels, so
nodes that stay large go through an exact prefix filter (``prefixes``). Documents still in large
nodes after that are searched without a depth limit, with new signatures and trees as needed.

Only connected components (groups) are needed, so pairs already in the same group are never
compared. This keeps the cost linear even for a group of a million near-duplicates: a node counts as
small once few of its members lie outside its largest group, and it is compared in bounded-size
tiles that emit one edge per member.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.llm.components import (
    connected_components,
    local_roots,
    min_component_ids,
    with_labels,
)
from eventmill.llm.prefixes import prefix_nodes
from eventmill.llm.runtime import (
    ScratchStorage,
    filter_by_keys,
    build_bigint_batch,
    map_batches,
    map_groups,
    uniform,
)
from eventmill.llm.shingles import SIGNATURE_TOKENS, TOKEN_TYPE, ShingleSets
from eventmill.llm.words import GOLDEN_GAMMA, to_list_array, mix64, to_utf8_buffer

# Number of tree levels to descend between node size checks.
LEVELS_PER_PASS = 3
# Probe trees run one pass ahead. They find most groups, which the other trees can then skip.
PROBE_TREES = 2
# Minimum passes per search. Documents still in large nodes afterwards are considered unresolved.
MIN_PASSES = 2


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path similarity join.

    Two sets match if their Jaccard similarity is at least ``percent`` percent. ``recall`` is the
    probability of finding a pair exactly at that threshold, at any depth; more similar pairs have
    higher recall. One search uses enough trees for ``recall_depth`` levels and is repeated if it
    goes deeper. A task compares about twice ``leaf_size`` documents at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    recall_depth: int = 2 * LEVELS_PER_PASS
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError("percent must lie in (0, 100] and recall in (0, 1)")
        if min(self.shingle_words, self.leaf_size) < 1:
            raise ValueError("shingle_words and leaf_size must be positive")

    @property
    def branching(self) -> float:
        """Mean branching factor, set so a pair at the threshold shares one child on average."""
        return 100 / self.percent

    @property
    def trees(self) -> int:
        """Number of trees per search."""
        miss_prob = self._split(self.percent / 100, self.recall_depth)
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a candidate: five standard deviations below the threshold."""
        threshold = self.percent / 100
        stddev = math.sqrt(SIGNATURE_TOKENS * threshold * (1 - threshold))
        return math.floor(SIGNATURE_TOKENS * threshold - 5 * stddev)

    def missed(self, num_passes: int) -> float:
        """Return the probability that all trees split a threshold pair within ``num_passes``.

        The trees sample the same signature, so they are only conditionally independent given the
        fraction of matching tokens.
        """
        threshold = self.percent / 100
        n_probes = min(PROBE_TREES, self.trees)
        miss_prob = 0.0
        for n_equal in range(SIGNATURE_TOKENS + 1):
            n_unequal = SIGNATURE_TOKENS - n_equal
            similarity = n_equal / SIGNATURE_TOKENS
            pmf = (
                math.comb(SIGNATURE_TOKENS, n_equal)
                * threshold**n_equal
                * (1 - threshold) ** n_unequal
            )
            probe_miss_prob = self._split(similarity, num_passes * LEVELS_PER_PASS)
            deferred_miss_prob = self._split(
                similarity, (num_passes - 1) * LEVELS_PER_PASS
            )
            miss_prob += (
                pmf
                * probe_miss_prob**n_probes
                * deferred_miss_prob ** (self.trees - n_probes)
            )
        return miss_prob

    def _split(self, similarity: float, depth: int) -> float:
        """Return the probability that two signatures share no node at ``depth`` in one tree."""
        extra_branch_prob, min_branches = math.modf(self.branching)
        miss_prob = 0.0
        for _ in range(depth):
            branch_miss_prob = 1 - similarity * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return miss_prob


def near_duplicate_groups(
    docs: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group.

    Returns ``doc_id, n_shingles, component_id, kept``. ``component_id`` is the smallest id in the
    connected component, and that document is marked ``kept``. Every edge is verified on the full
    shingle sets. Null and blank texts have no shingles and never match; rows with a null id never
    match either and are kept. Rows with the same id count as one document with all their edges.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    return _assign_groups(
        docs, settings, ScratchStorage(docs.sparkSession, "near-duplicates")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each group.

    If several rows share that id, the one with the smallest row hash is kept.
    """
    scratch = ScratchStorage(docs.sparkSession, "near-duplicates")
    id_counts = (
        _assign_groups(docs, settings, scratch).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = ScratchStorage(docs.sparkSession, "dropped").store(
        id_counts.filter("NOT kept OR count > 1")
    )
    scratch.clear()
    repeated_id_rows = filter_by_keys(
        docs, duplicate_ids.filter("kept").select("doc_id")
    )
    deduped = repeated_id_rows.select(F.struct("*").alias("row")).groupBy("row.doc_id")
    deduped = deduped.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    ).select("row.*")
    return filter_by_keys(docs, duplicate_ids.select("doc_id"), "left_anti").union(
        deduped
    )


def _assign_groups(
    docs: DataFrame, settings: ChosenPathConfig, scratch: ScratchStorage
) -> DataFrame:
    """Assign a group to each row. Only the two tables backing the result remain in ``scratch``."""
    search_scratch = ScratchStorage(docs.sparkSession, "chosen-path")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    doc_signatures = scratch.store(_compute_signatures(texts, settings))
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    # Partial aggregation deduplicates identical sets before the shuffle, however many there are.
    distinct_sets = search_scratch.store(
        doc_signatures.filter(is_matchable)
        .groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    labels = _find_components(
        distinct_sets.select("id", "signature"), texts, settings, search_scratch
    )
    exact_duplicates = doc_signatures.join(
        distinct_sets.filter("copies > 1").select("digest", "id"), "digest"
    )
    edges = (
        with_labels(exact_duplicates, labels).select("doc_id", "label").union(labels)
    )
    components = connected_components(search_scratch.store(edges), scratch)
    search_scratch.clear()
    return with_labels(
        doc_signatures.withColumnRenamed("doc_id", "id"), components
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("label").alias("component_id"),
        F.col("id").eqNullSafe(F.col("label")).alias("kept"),
    )


def _find_components(
    signatures: DataFrame,
    texts: DataFrame,
    settings: ChosenPathConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Search until the target ``recall`` is reached and return ``(id, label)`` for matched sets.

    Pairs that the initial passes neither split nor compare are resolved by prefix filtering. Only
    documents still in large nodes after that are searched repeatedly without a depth limit. The
    false negative budget is split evenly between the initial passes and all later searches. If the
    initial passes alone exceed their half, all documents are searched again.
    """
    miss_budget = (1 - settings.recall) / 2
    labels = signatures.select("id", F.col("id").alias("label")).limit(0)
    labels, unresolved_ids, miss_prob = _traverse_trees(
        signatures, texts, labels, settings, scratch, MIN_PASSES
    )
    if miss_prob > miss_budget:
        unresolved_ids = signatures.select("id")
    elif not unresolved_ids.isEmpty():
        signatures = scratch.store(filter_by_keys(signatures, unresolved_ids))
        texts = scratch.store(filter_by_keys(texts, unresolved_ids).distinct())
        labels, unresolved_ids = _run_prefix_filter_join(
            signatures, texts, labels, settings, scratch
        )
    if unresolved_ids.isEmpty():
        return labels
    texts = scratch.store(filter_by_keys(texts, unresolved_ids))
    miss_prob = 1.0
    while miss_prob > miss_budget:
        settings = replace(settings, seed=settings.seed + 1)
        doc_signatures = _compute_signatures(texts, settings).filter("n_shingles > 0")
        signatures = scratch.store(
            doc_signatures.selectExpr("doc_id AS id", "signature").distinct()
        )
        labels, unresolved_ids, search_miss_prob = _traverse_trees(
            signatures, texts, labels, settings, scratch
        )
        scratch.release(signatures, unresolved_ids)
        miss_prob *= search_miss_prob
    return labels


def _run_prefix_filter_join(
    signatures: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    settings: ChosenPathConfig,
    scratch: ScratchStorage,
) -> tuple[DataFrame, DataFrame]:
    """Compare unresolved documents within prefix filter nodes, which never split a matching pair.

    Returns ``labels`` updated with the new edges, and the ids in nodes that remain large after
    their near-duplicates have been merged.
    """
    schema = "id bigint, digest binary, shingles array<bigint>"
    shingle_sets = map_batches(
        texts, partial(_compute_batch_shingles, settings), schema
    )
    frontier = prefix_nodes(shingle_sets, settings.percent, scratch)
    for _ in range(MIN_PASSES):
        if not frontier.isEmpty():
            labels, frontier = _process_frontier(
                frontier, signatures, texts, labels, settings, scratch
            )
    return labels, _to_distinct_ids(frontier, scratch)


def _traverse_trees(
    signatures: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    settings: ChosenPathConfig,
    scratch: ScratchStorage,
    max_passes: int | None = None,
) -> tuple[DataFrame, DataFrame, float]:
    """Traverse all trees until every node is small or ``max_passes`` is reached.

    Returns ``labels`` updated with the new edges, the ids in nodes that are still large, and the
    probability that the traversal split a pair at the threshold.
    """
    roots = signatures.withColumn(
        "tree", F.explode(F.sequence(F.lit(1), F.lit(settings.trees)))
    )
    nodes = _descend(
        roots.withColumn("node", F.xxhash64(F.lit(settings.seed), "tree")), settings
    )
    # Most documents are only in singleton nodes by now, so their texts are not read again.
    shared_nodes = scratch.store(
        nodes.groupBy("node").count().filter("count > 1").select("node")
    )
    members = scratch.store(
        nodes.join(shared_nodes, "node", "left_semi").select("node", "id", "tree")
    )
    signatures = scratch.store(filter_by_keys(signatures, members.select("id")))
    texts = scratch.store(filter_by_keys(texts, signatures.select("id")))
    scratch.release(shared_nodes)

    is_probe = F.col("tree") <= PROBE_TREES
    frontier, deferred = (
        members.filter(condition).drop("tree") for condition in (is_probe, ~is_probe)
    )
    for num_passes in count(1):
        labels, large_nodes = _process_frontier(
            frontier, signatures, texts, labels, settings, scratch
        )
        if num_passes == max_passes or (
            num_passes >= MIN_PASSES and large_nodes.isEmpty()
        ):
            break
        children = _descend(large_nodes.join(signatures, "id"), settings)
        children = scratch.store(children.select("node", "id"))
        scratch.release(large_nodes)
        frontier = children if deferred is None else children.union(deferred)
        deferred = None
    scratch.release(members, texts, signatures)
    return labels, _to_distinct_ids(large_nodes, scratch), settings.missed(num_passes)


def _process_frontier(
    frontier: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    settings: ChosenPathConfig,
    scratch: ScratchStorage,
) -> tuple[DataFrame, DataFrame]:
    """Compare documents within nodes and return updated ``labels`` and the rows of large nodes."""
    mixed = _multi_group_nodes(frontier, labels, settings, scratch)
    edges = _compare_tiles(
        _tiles(mixed, settings), signatures, texts, settings, scratch
    )
    if not edges.isEmpty():
        labels = connected_components(labels.union(edges), scratch)
    large_nodes = scratch.store(mixed.filter("NOT small").select("node", "id"))
    scratch.release(frontier, mixed, edges)
    return labels, large_nodes


def _to_distinct_ids(nodes: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Materialize the distinct ids of the stored ``(node, id)`` rows and release the input."""
    ids = scratch.store(nodes.select("id").distinct())
    scratch.release(nodes)
    return ids


def _descend(members: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Expand ``(node, signature)`` rows by one pass. The node id selects the tokens to split on."""
    token_bytes = TOKEN_TYPE.itemsize
    num_branches = F.floor(settings.branching + uniform("node"))
    position = F.pmod(F.xxhash64("node", "branch"), F.lit(SIGNATURE_TOKENS)).cast("int")
    token = F.substring("signature", position * token_bytes + 1, token_bytes)
    for _ in range(LEVELS_PER_PASS):
        members = members.withColumn(
            "branch", F.explode(F.sequence(F.lit(1), num_branches))
        )
        members = members.withColumn("node", F.xxhash64("node", "branch", token))
    return members


def _multi_group_nodes(
    frontier: DataFrame,
    labels: DataFrame,
    settings: ChosenPathConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return the members of nodes with multiple groups. ``core`` is a node's largest group."""
    members = scratch.store(with_labels(frontier, labels))
    groups = members.groupBy("node", "label").agg(
        F.count("*").alias("n"), F.min("id").alias("id")
    )
    node_stats = scratch.store(
        groups.groupBy("node")
        .agg(
            F.sum("n").alias("size"),
            F.max("n").alias("core_size"),
            F.max(F.struct("n", "label"))["label"].alias("core"),
            F.min("id").alias("anchor"),
        )
        .filter("size > core_size")
        .withColumn("small", F.col("size") - F.col("core_size") <= settings.leaf_size)
    )
    mixed = scratch.store(members.join(node_stats, "node"))
    scratch.release(members, node_stats)
    return mixed


def _tiles(mixed: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Partition node members into tiles of bounded size.

    In a small node, the core is hash-partitioned and the few other members are replicated to every
    tile, covering all cross-group pairs. A large node will branch again; until then it is
    hash-partitioned with one anchor member replicated to every tile. This merges near-duplicates,
    which branching alone would rarely separate.
    """
    is_small = F.col("small")
    num_tiles = F.ceil(
        F.when(is_small, F.col("core_size")).otherwise(F.col("size"))
        / settings.leaf_size
    )
    is_replicated = F.when(is_small, F.expr("label != core")).otherwise(
        F.expr("id = anchor")
    )
    hashed_tile = F.array(F.pmod(F.xxhash64("node", "id"), num_tiles))
    tile_indices = F.when(is_replicated, F.sequence(F.lit(0), num_tiles - 1)).otherwise(
        hashed_tile
    )
    assignments = mixed.withColumn("piece", F.explode(tile_indices))
    return assignments.select(F.xxhash64("node", "piece").alias("tile"), "id", "label")


def _compare_tiles(
    tiles: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    settings: ChosenPathConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return edges between groups. Only texts that pass the signature filter are shuffled."""
    candidates = map_groups(
        tiles.join(signatures, "id"),
        "tile",
        partial(_find_candidate_blocks, settings),
        "block bigint, id bigint, label bigint",
    )
    blocks = scratch.store(candidates.distinct())
    if blocks.isEmpty():
        return blocks.drop("block")
    # Partial aggregation deduplicates rows before the shuffle, which the join then reuses.
    candidate_texts = filter_by_keys(texts, blocks.select("id")).groupBy("id")
    candidate_texts = candidate_texts.agg(
        F.explode(F.collect_set("text")).alias("text")
    )
    members = blocks.join(candidate_texts, "id")
    edges = scratch.store(
        map_groups(
            members,
            "block",
            partial(_verify_candidate_blocks, settings),
            "id bigint, label bigint",
        )
    )
    scratch.release(blocks)
    return edges


def _compute_signatures(texts: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
    return map_batches(texts, partial(_compute_batch_signatures, settings), schema)


def _compute_batch_signatures(
    settings: ChosenPathConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = ShingleSets.of(batch["text"], settings.shingle_words)
    return pa.record_batch(
        [
            batch["id"],
            shingle_sets.sizes,
            shingle_sets.digests(),
            shingle_sets.signatures(settings.seed),
        ],
        names=["doc_id", "n_shingles", "digest", "signature"],
    )


def _compute_batch_shingles(
    settings: ChosenPathConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = ShingleSets.of(batch["text"], settings.shingle_words)
    return pa.record_batch(
        [
            batch["id"],
            shingle_sets.digests(),
            to_list_array(shingle_sets.offsets, shingle_sets.hashes.view(np.int64)),
        ],
        names=["id", "digest", "shingles"],
    )


def _find_candidate_blocks(
    settings: ChosenPathConfig, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    """Split tiles into candidate blocks of members connected by similar signatures.

    The block id is a hash of its member ids, so a block found by several trees is verified once.
    """
    ids = batch["id"].to_numpy()
    labels = batch["label"].to_numpy()
    tokens = (
        to_utf8_buffer(batch["signature"])[0]
        .view(TOKEN_TYPE)
        .reshape(-1, SIGNATURE_TOKENS)
    )
    roots = np.arange(len(ids))
    min_matches = settings.least_agreement
    for tile in tiles:
        # Skip same-group pairs. If the core is a majority of the tile, it has the median label.
        non_core = np.flatnonzero(
            labels[tile] != np.sort(labels[tile])[len(labels[tile]) // 2]
        )
        match_counts = (tokens[tile][non_core, None] == tokens[tile]).sum(
            axis=2, dtype=np.uint8
        )
        is_candidate = (match_counts >= min_matches) & (
            labels[tile][non_core, None] != labels[tile]
        )
        left, right = is_candidate.nonzero()
        roots[tile] = tile.start + local_roots(
            tile.stop - tile.start, non_core[left], right
        )
    block_hashes = np.zeros(len(ids), np.uint64)
    np.add.at(block_hashes, roots, mix64(ids.view(np.uint64) + GOLDEN_GAMMA))
    is_paired = np.bincount(roots)[roots] > 1
    block_ids = block_hashes[roots].view(np.int64)
    return build_bigint_batch(
        [(block_ids[is_paired], ids[is_paired], labels[is_paired])],
        "block",
        "id",
        "label",
    )


def _verify_candidate_blocks(
    settings: ChosenPathConfig, batch: pa.RecordBatch, blocks: list[slice]
) -> pa.RecordBatch:
    """Check exact Jaccard similarity per block; link each group to its smallest reachable label."""
    shingle_sets = ShingleSets.of(batch["text"], settings.shingle_words)
    labels, edges = batch["label"].to_numpy(), []
    for block in blocks:
        intersection, union = shingle_sets.overlaps(block)
        is_match = 100 * intersection >= settings.percent * np.maximum(union, 1)
        new_labels = min_component_ids(labels[block], *is_match.nonzero())
        changed = new_labels != labels[block]
        edges.append((labels[block][changed], new_labels[changed]))
    return build_bigint_batch(edges, "id", "label")
