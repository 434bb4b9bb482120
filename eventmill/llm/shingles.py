"""Word shingle sets, MinHash signatures and pairwise overlaps for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from eventmill.llm.words import Words

# Number of MinHash permutations. A signature stores the low bits of the minimum under each one.
SIGNATURE_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")
# Maximum shingles per matrix multiplication when computing overlaps, regardless of text length.
SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes for each text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``width`` words; a shorter text forms one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        first_shingle_ends = words.offsets[:-1] + np.minimum(words.counts, width) - 1
        is_complete = np.arange(len(words.codes)) >= first_shingle_ends[words.owners]
        hashes = words.phrase_hashes(width)[is_complete]
        text_indices = words.owners[is_complete]
        text_range = np.arange(len(texts) + 1)
        for start, end in pairwise(np.searchsorted(text_indices, text_range)):
            hashes[start:end].sort()
        is_distinct = np.ones(len(hashes), bool)
        is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(
            hashes[is_distinct], np.searchsorted(text_indices[is_distinct], text_range)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Identical sets have identical digests."""
        sets = (self.hashes[start:end] for start, end in pairwise(self.offsets))
        return pa.array(map(xxh3_128_digest, sets), pa.binary())

    def signatures(self, seed: int) -> pa.Array:
        """Return each set's MinHash signature as bytes.

        Two sets share a given token with probability equal to their Jaccard similarity.
        """
        multipliers = np.random.default_rng(seed).integers(
            0, 2**32, SIGNATURE_TOKENS, np.uint32
        )
        values = (self.hashes >> 32).astype(np.uint32)
        nonempty = np.flatnonzero(self.sizes)
        tokens = np.zeros((len(self.sizes), SIGNATURE_TOKENS), TOKEN_TYPE)
        for position, multiplier in enumerate(multipliers | 1):
            permuted = values * multiplier
            tokens[nonempty, position] = np.minimum.reduceat(
                permuted, self.offsets[nonempty]
            )
        return pa.array([row.tobytes() for row in tokens], pa.binary())

    def overlaps(self, group: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return a group's pairwise intersection and union sizes, valid only off the diagonal."""
        offsets = self.offsets[group.start : group.stop + 1]
        sizes = np.diff(offsets)
        hashes = self.hashes[offsets[0] : offsets[-1]]
        order = np.argsort(hashes)
        hashes = hashes[order]
        set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
        is_duplicate = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
        is_shared = is_duplicate[:-1] | is_duplicate[1:]
        set_indices = set_indices[is_shared]
        columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
        intersections = np.zeros((len(sizes), len(sizes)), np.int64)
        for start in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_PRODUCT):
            chunk = slice(
                *np.searchsorted(columns, [start, start + SHINGLES_PER_PRODUCT])
            )
            incidence = np.zeros(
                (len(sizes), columns[chunk][-1] - start + 1), np.float32
            )
            incidence[set_indices[chunk], columns[chunk] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return intersections, sizes[:, None] + sizes - intersections
