"""Exact prefix filtering for heavily overlapping sets: candidates must share a rare shingle.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection".
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmill.llm.runtime import ScratchStorage, map_batches
from eventmill.llm.words import to_list_array
from eventmill.operators.joins import lookup_join


def prefix_nodes(
    shingle_sets: DataFrame,
    percent: int,
    scratch: ScratchStorage,
    max_lookup_size: int = 2**16,
) -> DataFrame:
    """Materialize ``(node, id)`` rows so sets with at least ``percent`` similarity share a node.

    ``shingle_sets`` has one row per ``id`` and ``digest``, with its distinct ``shingles``. A pair
    is found in the node of its rarest shared shingle, so its overlap is limited to that shingle and
    more frequent ones. A set is pruned from a node if this upper bound misses the threshold even
    against the node's smallest set. Texts that add enough unique content to a shared passage are
    therefore excluded from all of that passage's nodes.

    Tasks rank the ``max_lookup_size`` most frequent shingles with an in-memory lookup, which avoids
    joining and sorting a passage once per text that contains it. Rarer shingles are ranked with a
    join. The lookup is only an optimisation and does not affect the resulting nodes.
    """
    shingle_sets = scratch.store(
        shingle_sets.withColumn("size", F.size("shingles").cast("bigint"))
    )
    shingles = shingle_sets.select(F.explode("shingles").alias("node"))
    doc_frequencies = scratch.store(
        shingles.groupBy("node").count().filter("count > 1").toDF("node", "holders")
    )
    frequent_shingles = (
        doc_frequencies.orderBy(F.desc("holders"), "node")
        .limit(max_lookup_size)
        .toArrow()["node"]
    )
    ranked = scratch.store(
        map_batches(
            shingle_sets,
            partial(
                _select_prefix_shingles, frequent_shingles.combine_chunks(), percent
            ),
            "id bigint, digest binary, size bigint, n_listed bigint, "
            "prefix array<struct<node bigint, most_overlap bigint>>, unlisted array<bigint>",
        )
    )
    scratch.release(shingle_sets)
    rare_shingles = ranked.select(
        "id", "digest", "size", "n_listed", F.explode("unlisted").alias("node")
    )
    frequency_window = Window.partitionBy("id", "digest").orderBy(
        F.desc("holders"), "node"
    )
    size = F.col("size")
    max_overlap = F.col("most_overlap")
    prefixes = scratch.store(
        lookup_join(rare_shingles, doc_frequencies, ["node"])
        .filter("holders IS NOT NULL")
        .withColumn(
            "most_overlap", F.col("n_listed") + F.row_number().over(frequency_window)
        )
        .filter(100 * max_overlap >= percent * size)
        .select("id", "size", "node", "most_overlap")
        .unionByName(ranked.select("id", "size", F.inline("prefix")))
    )
    min_sizes = scratch.store(
        prefixes.groupBy("node").agg(F.min("size").alias("smallest"))
    )
    can_match = 100 * max_overlap >= percent * (size + F.col("smallest") - max_overlap)
    nodes = scratch.store(
        prefixes.join(min_sizes, "node").filter(can_match).select("node", "id")
    )
    scratch.release(ranked, doc_frequencies, prefixes, min_sizes)
    return nodes


def _select_prefix_shingles(
    listed: pa.Array, percent: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Count each set's shingles found in ``listed`` and select those rare enough for its prefix."""
    shingles = batch["shingles"].flatten()
    sizes = batch["size"].to_numpy()
    row_ids = np.repeat(np.arange(len(batch)), sizes)
    row_bounds = np.arange(len(batch) + 1)
    global_ranks = pc.index_in(shingles, listed).fill_null(-1).to_numpy()
    listed_idx = np.flatnonzero(global_ranks >= 0)
    unlisted_idx = np.flatnonzero(global_ranks < 0)
    listed_idx = listed_idx[np.lexsort((global_ranks[listed_idx], row_ids[listed_idx]))]
    offsets = np.searchsorted(row_ids[listed_idx], row_bounds)
    ranks = np.arange(1, len(listed_idx) + 1) - offsets[row_ids[listed_idx]]
    in_prefix = 100 * ranks >= percent * sizes[row_ids[listed_idx]]
    prefix = pa.record_batch(
        {"node": shingles.take(listed_idx[in_prefix]), "most_overlap": ranks[in_prefix]}
    )
    return pa.record_batch(
        {
            "id": batch["id"],
            "digest": batch["digest"],
            "size": sizes,
            "n_listed": np.diff(offsets),
            "prefix": to_list_array(
                np.searchsorted(row_ids[listed_idx[in_prefix]], row_bounds),
                prefix.to_struct_array(),
            ),
            "unlisted": to_list_array(
                np.searchsorted(row_ids[unlisted_idx], row_bounds),
                shingles.take(unlisted_idx),
            ),
        }
    )
