"""Vectorized word operations on batches of texts, so Python only loops over distinct words."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Keep chunks small: the word arrays use about 15 times as much memory as the input text.
CHUNK_BYTES = 2**18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(values))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 ``data`` at ``offsets`` into an Arrow string array."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def apply_in_chunks(
    function: Callable[[pa.Array], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """Apply ``function`` to ``texts`` in chunks of about ``CHUNK_BYTES`` and concatenate the results.

    Texts are never split: each is assigned to a chunk by its starting byte offset.
    """
    chunk_ids = to_utf8_buffer(texts)[1][:-1] // CHUNK_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return np.concatenate(
        [function(texts[start:end]) for start, end in pairwise(bounds)]
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of ``texts``."""
    points = np.frombuffer(
        to_utf8_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def classify_code_points(
    points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Classify each code point, calling ``classify`` once per distinct character."""
    lookup = np.bincount(points, minlength=1)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [classify(chr(point)) for point in distinct_points]
    return lookup[points]


def previous(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag ``values`` by one within each segment defined by ``offsets``, filling with 0."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = 0
    return shifted


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` per segment, with 0 for empty segments. ``offsets`` must cover all values."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    nonempty = np.diff(offsets) > 0
    sums[nonempty] = np.add.reduceat(values, offsets[:-1][nonempty], dtype=np.float64)
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def gather_and_concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` at ``indices`` and concatenate them per segment defined by ``offsets``."""
    gathered = lists.take(indices)
    return to_list_array(gathered.offsets.to_numpy()[offsets], gathered.values)


@dataclass(frozen=True)
class Words:
    """Flat, dictionary-encoded words from a batch of texts split on ASCII whitespace."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    starts: np.ndarray  # byte offset of each word in ``to_utf8_buffer(texts)``
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words; a null text has no words."""
        data, text_offsets = to_utf8_buffer(texts)
        in_word = ~is_space(data)
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[text_offsets] = True
        is_word_start = in_word & after_boundary[:-1]
        word_bytes = data[in_word]
        words = cut(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        encoded = words.dictionary_encode()
        starts = np.flatnonzero(is_word_start)
        codes = encoded.indices.to_numpy().astype(np.intp)
        return cls(
            encoded.dictionary, codes, starts, np.searchsorted(starts, text_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    @cached_property
    def folded_hashes(self) -> np.ndarray:
        """The hash of each word, ignoring case and surrounding punctuation."""
        normalized = pc.utf8_trim(pc.utf8_lower(self.vocabulary), string.punctuation)
        return hash_strings(normalized)[self.codes]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return segment_sums(values, self.offsets)

    def phrase_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram ending at each word, using fewer words near the start of a text."""
        ngram_hashes = self.hashes
        for _ in range(ngram_size - 1):
            ngram_hashes = (
                previous(ngram_hashes, self.offsets) * GOLDEN_GAMMA + self.hashes
            )
        return mix64(ngram_hashes)
