"""Byte-level BPE encoding and decoding with a given ``tokenizer.json``.

Spark counts the words in the corpus. Frequent words are merged once and compiled into a transducer
that executors memory-map; all other words are merged on the fly. The lexicon is only a cache: the
token ids are the same with any lexicon or none.
"""

import heapq
import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.llm.lexicon import Lexicon
from eventmill.llm.runtime import (
    ScratchStorage,
    make_arrow_udf,
    distribute_file,
    map_batches,
    sanitize_text,
    with_struct_fields,
)
from eventmill.llm.words import (
    gather_and_concat_lists,
    cut,
    is_space,
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffer,
)

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Fast path: most chunks are a single word of Latin letters, which is much cheaper to match.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Letters and digits added after Unicode 16. The tokenizers library follows Unicode 16, so it
# treats them as neither letters nor digits.
POST_UNICODE_16_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
POST_UNICODE_16_PATTERN = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        POST_UNICODE_16_CODE_POINTS,
    )
    + "]"
)
# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Longer words are merged individually and excluded from the lexicon, which bounds its size.
SHORT_WORD_BYTES = 24


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    tokens: pa.Array  # token bytes, indexed by id
    byte_ids: list[int]
    merges: np.ndarray  # rows of (left id, right id, merged id), highest priority first
    added_ids: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a file in the tokenizers library format. Only plain byte-level BPE is supported."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + index): byte for index, byte in enumerate(non_printable)
        }
        ids = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {token_id: content.encode() for content, token_id in added.items()}
        tokens |= {
            ids[t]: bytes(map(char_to_byte.get, t)) for t in ids if t not in added
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
            [
                ids[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32),
            added,
        )

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (a, b): (rank, merged)
            for rank, (a, b, merged) in enumerate(self.merges.tolist())
        }

    @cached_property
    def _added_token(self) -> regex.Pattern:
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def split(self, chunks: list[str]) -> list[list[str]]:
        """Pre-tokenize each chunk into words. An added token is always a single word."""
        joined = "\n".join(chunks)
        if not (
            self._added_token.search(joined) or POST_UNICODE_16_PATTERN.search(joined)
        ):
            return list(map(WORD_PATTERN.findall, chunks))
        return [
            [
                word
                for part in self._added_token.split(chunk)
                for word in (
                    [part] if part in self.added_ids else _pretokenize_unicode_16(part)
                )
            ]
            for chunk in chunks
        ]

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, applying merges in rank order, leftmost first on ties."""
        is_added = pc.is_in(words, pa.array(list(self.added_ids), words.type))
        is_long_or_added = pc.or_(
            is_added, pc.greater(pc.binary_length(words), SHORT_WORD_BYTES)
        )
        short_ids = self._merge_short(words.filter(pc.invert(is_long_or_added)))
        long_ids = pa.array(
            map(self._merge_long, words.filter(is_long_or_added).to_pylist()),
            short_ids.type,
        )
        return _interleave(
            is_long_or_added.to_numpy(zero_copy_only=False), long_ids, short_ids
        )

    def _merge_short(self, words: pa.Array) -> pa.ListArray:
        """Run vectorized BPE, applying one merge per word per iteration until none remain."""
        data, offsets = to_utf8_buffer(words)
        ids = np.array(self.byte_ids, np.int64)[data]
        no_rank = len(self.merges)
        pairs = pa.array(self.merges[:, 0].astype(np.int64) << 32 | self.merges[:, 1])
        # ranks[i] is the rank of the pair starting at position i, so a word's last id has no rank.
        ranks = np.full(len(ids), no_rank)
        stale = np.arange(len(ids) - 1)
        while len(stale):
            ranks[stale] = pc.index_in(
                ids[stale] << 32 | ids[stale + 1], pairs
            ).fill_null(no_rank)
            ranks[offsets[1:] - 1] = no_rank
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            has_merge = best >> 32 < no_rank
            rank, pos = np.divmod(best[has_merge], 2**32)
            ids[pos] = self.merges[rank, 2]
            ids = np.delete(ids, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            offsets = offsets - lengths_to_offsets(has_merge)
            pos = pos - np.arange(len(pos))
            stale = np.concatenate([pos[pos > 0] - 1, pos[pos < len(ids) - 1]])
        return to_list_array(offsets, ids.astype(np.int32))

    def _merge_long(self, word: str) -> list[int]:
        """Run BPE on a single word of any length in O(n log n) time, using a heap."""
        if word in self.added_ids:
            return [self.added_ids[word]]
        # The trailing None is a sentinel for both ends of the linked list.
        ids = [*(self.byte_ids[byte] for byte in word.encode()), None]
        rules = self._rules
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (rules[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in rules
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if rules.get((ids[pos], ids[right])) != rule:
                continue
            ids[pos], ids[right] = rule[1], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if new_rule := rules.get((ids[first], ids[second])):
                    heapq.heappush(heap, (new_rule, first))
        return [token_id for token_id in ids if token_id is not None]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        known_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        data, offsets = to_utf8_buffer(self.tokens.take(known_ids))
        offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (data[start:end].tobytes() for start, end in pairwise(offsets))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def __reduce__(self):
        """Pickle only the fields; cached properties are faster to rebuild than to unpickle."""
        return Vocabulary, (self.tokens, self.byte_ids, self.merges, self.added_ids)


@dataclass(frozen=True)
class Encoder:
    """A vocabulary and the ``SparkFiles`` name of its compiled lexicon."""

    vocabulary: Vocabulary
    lexicon_file: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        split = _Split.of(texts, self.vocabulary)
        in_lexicon, lexicon_ids = Lexicon.open(
            SparkFiles.get(self.lexicon_file)
        ).look_up(split.words)
        merged_ids = self.vocabulary.merge(split.words.filter(~in_lexicon))
        ids_by_word = _interleave(
            in_lexicon, lexicon_ids.filter(in_lexicon), merged_ids
        )
        ids_by_chunk = gather_and_concat_lists(
            ids_by_word, split.word_codes, split.word_offsets
        )
        return gather_and_concat_lists(
            ids_by_chunk, split.chunk_codes, split.chunk_offsets
        )


def compile_encoder(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 65_536
) -> Encoder:
    """Build an encoder whose lexicon has up to ``max_words`` of the top words in ``text``.

    Words tied in frequency are included or excluded together. Words that occur once are excluded.
    """

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        split = _Split.of(batch["text"], vocabulary)
        weights = np.repeat(np.bincount(split.chunk_codes), np.diff(split.word_offsets))
        counts = np.bincount(split.word_codes, weights).astype(np.int64)
        return pa.record_batch({"word": split.words, "uses": counts})

    scratch = ScratchStorage(docs.sparkSession, "lexicon")
    counts = scratch.store(
        map_batches(
            docs.select(sanitize_text().alias("text")),
            count_words,
            "word string, uses bigint",
        )
        .filter(F.octet_length("word") <= SHORT_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    histogram = (
        counts.groupBy("uses").count().orderBy(F.desc("uses")).take(max_words + 1)
    )
    cutoff_index = np.searchsorted(
        np.cumsum([count for _, count in histogram]), max_words, "right"
    )
    cutoff_freq = histogram[cutoff_index].uses if cutoff_index < len(histogram) else 0
    top_words = (
        counts.filter(F.col("uses") > cutoff_freq).toArrow()["word"].combine_chunks()
    )
    scratch.release(counts)
    words = top_words.cast(pa.binary()).to_pylist()
    ids = vocabulary.merge(top_words).to_pylist()
    lexicon = Lexicon.compile(dict(zip(words, ids, strict=True)))
    return Encoder(
        vocabulary, distribute_file(docs.sparkSession, lexicon.to_bytes(), ".lexicon")
    )


def encode(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the ``token_ids`` of each ``text``, untruncated; null or empty text yields no tokens.

    No special tokens are added, but any that appear literally in the text are mapped to their ids.
    Duplicate rows get identical ids. An existing ``token_ids`` column is overwritten and other
    columns pass through; empty input returns an empty result.
    """
    ids = make_arrow_udf(docs.sparkSession, encoder.encode, "array<int>")(
        sanitize_text()
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded`` text of ``token_ids``, including special tokens; null yields no text."""
    text = make_arrow_udf(df.sparkSession, vocabulary.decode, "string")("token_ids")
    return df.withColumn("decoded", text)


def round_trip(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Run ``encode`` and ``decode`` in one UDF; chaining the two would make Spark encode twice."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encoder.encode(texts)
        columns = {"token_ids": ids, "decoded": encoder.vocabulary.decode(ids)}
        return pa.record_batch(columns).to_struct_array()

    schema = "token_ids array<int>, decoded string"
    result = make_arrow_udf(docs.sparkSession, encode_and_decode, schema)(
        sanitize_text()
    )
    return with_struct_fields(docs, result, "token_ids", "decoded")


@dataclass(frozen=True)
class _Split:
    """A two-level dictionary encoding: texts as chunk codes, and distinct chunks as word codes."""

    words: pa.Array
    word_codes: np.ndarray
    word_offsets: np.ndarray
    chunk_codes: np.ndarray
    chunk_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Vocabulary) -> "_Split":
        """Split texts into chunks where whitespace follows a visible character, then into words.

        No word spans such a boundary. Most chunks repeat, so only distinct ones are pre-tokenized.
        """
        data, offsets = to_utf8_buffer(texts)
        spaces = np.flatnonzero(is_space(data[2:])) + 2
        last, lead = data[spaces - 1], data[spaces - 2]
        # Printable ASCII and two-byte characters from U+00C0 up are never whitespace.
        after_visible = ((last > 0x20) & (last < 0x7F)) | (
            (lead >= 0xC3) & (lead < 0xE0)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[after_visible]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = cut(data, boundaries).dictionary_encode()
        is_word = pc.match_substring_regex(chunks.dictionary, PLAIN_WORD_PATTERN)
        is_word = is_word.to_numpy(zero_copy_only=False)
        plain_words = to_list_array(
            np.arange(is_word.sum() + 1), chunks.dictionary.filter(is_word)
        )
        other_chunks = (
            chunks.dictionary.filter(~is_word).to_numpy(zero_copy_only=False).tolist()
        )
        words_by_chunk = _interleave(
            is_word,
            plain_words,
            pa.array(vocabulary.split(other_chunks), plain_words.type),
        )
        words = words_by_chunk.flatten().cast(pa.string()).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            words_by_chunk.offsets.to_numpy(),
            chunks.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


def _pretokenize_unicode_16(text: str) -> list[str]:
    return [
        text[match.start() : match.end()]
        for match in WORD_PATTERN.finditer(POST_UNICODE_16_PATTERN.sub("?", text))
    ]


def _interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Take the next value from ``first`` where ``is_first`` is true, otherwise from ``second``."""
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported)
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        )
        # Reject added tokens that whitespace chunking or the plain-word fast path would miss.
        and not any(
            regex.search(r"\s|^\pL+$", token["content"])
            for token in spec["added_tokens"]
        )
    )
