"""Extract the main text of web pages.

Gradient-boosted trees score each DOM node as main content using its subtree density, attribute
tokens, depth and siblings. Tree decoding then finds the highest-scoring selection under two
constraints: dropping an element drops its descendants, and every kept element must contain text.
"""

from difflib import SequenceMatcher
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmill.llm.boosting import BoostedTrees
from eventmill.llm.dom import Forest
from eventmill.llm.runtime import (
    ScratchStorage,
    make_arrow_udf,
    bounded_sample,
    map_batches,
    sanitize_text,
)
from eventmill.llm.words import hash_strings, to_list_array


def train_extractor(labelled_df: DataFrame, sample_nodes: int = 60_000) -> BoostedTrees:
    """Train on up to ``sample_nodes`` DOM nodes from ``html`` pages labelled with main ``text``.

    ``text`` has one block per line; a node is labelled as main content if it contains any block.
    ``page_layouts.generate_synthetic_pages`` produces suitable input. Empty input raises an error.
    """
    scratch = ScratchStorage(labelled_df.sparkSession, "extractor")
    pages = labelled_df.select(
        sanitize_text("html").alias("html"), sanitize_text().alias("text")
    )
    schema = "node bigint, features array<float>, main boolean"
    nodes_df = scratch.store(map_batches(pages, _label_nodes, schema))
    sample = bounded_sample(nodes_df, sample_nodes).toArrow()
    scratch.release(nodes_df)
    features = sample["features"].combine_chunks().flatten().to_numpy()
    feature_columns = features.reshape(len(sample) or 1, -1).T.copy()
    return BoostedTrees.fit(feature_columns, sample["main"].to_numpy())


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main content extracted from the full ``html``.

    Null HTML and pages without main content yield an empty string. Character references are
    decoded, whitespace within each block is collapsed, and blocks are joined with newlines in
    document order; ``<br>`` ends a block. Nodes with a neutral score are dropped.
    No shuffle is required, and duplicate rows get identical results.
    Existing output columns are overwritten and others are preserved. Empty input returns no rows.
    """
    extract_udf = make_arrow_udf(
        pages.sparkSession, partial(main_texts, model), "string"
    )
    return pages.withColumn("text", extract_udf(sanitize_text("html")))


def main_texts(model: BoostedTrees, pages: pa.Array) -> pa.Array:
    """Extract the main text of each page in a batch."""
    forest = Forest.parse(pages.to_pylist())
    is_text = forest.nodes.chars > 0
    keep_mask = decode_tree(
        forest.nodes.parent, is_text, model.log_odds(forest.features())
    )
    selected_nodes = np.flatnonzero(keep_mask & is_text)
    blocks = [forest.texts[node] for node in selected_nodes]
    offsets = [*np.searchsorted(selected_nodes, forest.roots), len(blocks)]
    return pa.array(
        ["\n".join(blocks[start:end]) for start, end in pairwise(offsets)], pa.string()
    )


def decode_tree(
    parents: np.ndarray, is_text: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the node mask that maximizes total ``log_odds`` subject to the tree constraints.

    A kept node must have a kept parent and, unless it is a text node, a kept child. Parents must
    precede their children in the input, and a root is its own parent.
    """
    parents = parents.tolist()
    scores = log_odds.tolist()
    child_gains = [0.0] * len(parents)
    best_child = [None] * len(parents)
    for node, is_leaf in reversed(list(enumerate(is_text.tolist()))):
        parent, child = parents[node], best_child[node]
        if not is_leaf:
            scores[node] += (
                -np.inf
                if child is None
                else child_gains[node] + min(scores[child], 0.0)
            )
        if parent != node:
            child_gains[parent] += max(scores[node], 0.0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    keep_mask = []
    for node, parent in enumerate(parents):
        is_candidate = scores[node] > 0 or best_child[parent] == node
        keep_mask.append(is_candidate and (parent == node or keep_mask[parent]))
    return np.array(keep_mask, bool)


def _label_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
    forest = Forest.parse(batch["html"].to_pylist())
    is_main = np.zeros(len(forest.texts), bool)
    for root, text in zip(forest.roots, batch["text"].to_pylist(), strict=True):
        text_nodes = [
            node for node in range(root, forest.ends[root]) if forest.texts[node]
        ]
        # Match in document order to distinguish a menu entry from a heading with the same text.
        lines = [" ".join(line.split()) for line in text.split("\n")]
        matcher = SequenceMatcher(
            None, [forest.texts[node] for node in text_nodes], lines, False
        )
        for start, _, length in matcher.get_matching_blocks():
            is_main[text_nodes[start : start + length]] = True
    features = forest.features()
    node_counts = forest.ends[forest.roots] - forest.roots
    page_hashes = np.repeat(hash_strings(batch["html"]).view(np.int64), node_counts)
    return pa.record_batch(
        {
            "node": page_hashes ^ (np.arange(len(is_main)) - forest.nodes.root),
            "features": to_list_array(
                np.arange(len(is_main) + 1) * len(features), features.T.ravel()
            ),
            "main": forest.subtree_sums(is_main) > 0,
        }
    )
