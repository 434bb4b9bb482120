"""Detect license texts and notices in documents using patience diff alignment.

Words that are unique in both a text span and a template serve as anchors. The longest increasing
subsequence of anchors is kept, and the gaps between them are aligned recursively. A license is
reported when template coverage meets a threshold, which tolerates rewrapping, edits and insertions.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.llm.license_templates import Template, standard_templates
from eventmill.llm.runtime import make_arrow_udf, sanitize_text

# A word is a run of letters or a version number; "v3" is two words.
WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
# Alignment stops at an insertion longer than max(MIN_GAP, template length // 4) words.
MIN_GAP = 3
MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "family": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "coverage": pa.float64(),
    }
)
MATCHES_SCHEMA = (
    "array<struct<license:string,family:string,start:int,end:int,coverage:double>>"
)
# Ordered from least to most restrictive. Unlisted families rank as stricter than all of these.
FAMILIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "noncommercial",
    "proprietary",
)

Pair = tuple[int, int]


class _CompiledTemplate(NamedTuple):
    template: Template
    words: list[str]
    key_words: list[str]
    # Index in ``words`` of the anchor where alignment starts.
    pin: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Scan the full ``text`` and add the matched ``licenses`` and strictest ``license_family``.

    Each match has ``license, family, start, end`` (zero-based code point offsets, end exclusive)
    and ``coverage``, the fraction of template words aligned. Matches are sorted by position.
    Overlaps are resolved by most aligned words, then highest coverage, then shortest span, then
    first found. Null or empty text, or text with no license, gets no matches and a null family.

    Alignment starts at a cue word: the template's first keyword or, if it has none, any word from
    a subset large enough that every match must contain one. Texts without a cue are not tokenized.
    No shuffle is required, and duplicate rows get identical results.
    Existing output columns are overwritten and others are preserved. Empty input returns no rows.
    """
    by_cue = defaultdict(list)
    for template in standard_templates() if templates is None else templates:
        words = tokenize(template.text)
        key_words = tokenize(" ".join(template.key_words))
        if not words or not set(key_words) <= set(words):
            raise ValueError(f"a template of {template.license} lacks its key words")
        for anchor in (
            [words.index(key_words[0])]
            if key_words
            else _select_anchors(words, min_coverage)
        ):
            by_cue[words[anchor]].append(
                _CompiledTemplate(template, words, key_words, anchor)
            )
    scan = partial(_scan_batch, dict(by_cue), min_coverage)
    matches = make_arrow_udf(docs.sparkSession, scan, MATCHES_SCHEMA)(sanitize_text())
    strictest_first = F.lit(list(reversed(FAMILIES)))
    ranked_families = F.transform(
        matches["family"],
        lambda family: F.struct(
            F.array_position(strictest_first, family), family.alias("family")
        ),
    )
    return docs.withColumns(
        {"licenses": matches, "license_family": F.array_min(ranked_families)["family"]}
    )


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words, normalizing spellings and versions ("2.0" becomes "2")."""
    lowered = (word.lower().removesuffix(".0") for word in WORD_PATTERN.findall(text))
    return [SPELLINGS.get(word, word) for word in lowered]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text index, template index) pairs of aligned words in ascending order."""
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, template_start, template_end = gaps.pop()
        while (
            start < end
            and template_start < template_end
            and text[start] == template[template_start]
        ):
            pairs.append((start, template_start))
            start, template_start = start + 1, template_start + 1
        text_positions, template_positions = _unique_word_positions(
            text, start, end
        ), _unique_word_positions(template, template_start, template_end)
        anchors = longest_increasing_subsequence(
            [
                (i, template_positions[w])
                for w, i in text_positions.items()
                if w in template_positions
            ]
        )
        if not anchors:
            anchors = _first_common_word(
                text[start:end], template[template_start:template_end]
            )
            anchors = [(start + i, template_start + j) for i, j in anchors]
        if anchors:
            pairs += anchors
            bounds = [(start - 1, template_start - 1), *anchors, (end, template_end)]
            gaps += [
                (a + 1, c, b + 1, d) for (a, b), (c, d) in pairwise(bounds) if d - b > 1
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _select_anchors(words: list[str], min_coverage: float) -> list[int]:
    """Select one more anchor position than a match may omit, preferring rare, then long words."""
    counts, n_words = Counter(words), len(words)
    rarest_first = sorted(
        range(n_words), key=lambda i: (counts[words[i]], -len(words[i]))
    )
    return [
        i
        for n_missing, i in enumerate(rarest_first)
        if (n_words - n_missing) / n_words >= min_coverage
    ]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[i]: i for i in range(start, end) if counts[words[i]] == 1}


def _first_common_word(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Find the earliest shared word, used as a fallback anchor for gaps with no unique word."""
    pairs = [
        (text.index(word), template.index(word)) for word in set(text) & set(template)
    ]
    return [min(pairs, key=lambda pair: (sum(pair), pair))] if pairs else []


def _extend_alignment(
    text: Sequence[str], template: Sequence[str], max_gap: int
) -> Iterator[Pair]:
    """Yield aligned pairs from a shared first word until an insertion exceeds ``max_gap``."""
    prev_pair = (0, 0)
    for pair in align(text, template):
        if (pair[0] - prev_pair[0]) - (pair[1] - prev_pair[1]) > max_gap:
            return
        yield (prev_pair := pair)


def _align_at_anchor(
    words: list[str], pos: int, compiled: _CompiledTemplate
) -> list[int]:
    """Return the indices in ``words`` that align with the template when anchored at ``pos``."""
    anchor = compiled.pin
    max_gap = max(MIN_GAP, len(compiled.words) // 4)
    head = compiled.words[anchor::-1]
    tail = compiled.words[anchor:]
    left_window = words[max(0, pos + 1 - len(head) - max_gap) : pos + 1][::-1]
    right_window = words[pos : pos + len(tail) + max_gap]
    left_indices = {
        pos - offset for offset, _ in _extend_alignment(left_window, head, max_gap)
    }
    return sorted(
        left_indices
        | {pos + offset for offset, _ in _extend_alignment(right_window, tail, max_gap)}
    )


def _scan_text(
    by_cue: dict[str, list[_CompiledTemplate]], min_coverage: float, text: str
) -> list[tuple]:
    words, candidates = tokenize(text), []
    for pos, word in enumerate(words):
        for compiled in by_cue.get(word, ()):
            radius = 2 * len(compiled.words) + MIN_GAP
            window_words = set(words[max(0, pos - radius) : pos + radius])
            if not window_words.issuperset(compiled.key_words):
                continue
            if (
                sum(word in window_words for word in compiled.words)
                / len(compiled.words)
                < min_coverage
            ):
                continue
            aligned = _align_at_anchor(words, pos, compiled)
            coverage = len(aligned) / len(compiled.words)
            if coverage >= min_coverage and {words[i] for i in aligned} >= set(
                compiled.key_words
            ):
                candidates.append((aligned, coverage, compiled.template))
    char_spans = [word.span() for word in WORD_PATTERN.finditer(text)]
    matched_indices = set()
    matches = []
    for aligned, coverage, template in sorted(candidates, key=_match_sort_key):
        span = range(aligned[0], aligned[-1] + 1)
        if matched_indices.isdisjoint(span):
            matched_indices.update(span)
            start = char_spans[span[0]][0]
            end = char_spans[span[-1]][1]
            matches.append((template.license, template.family, start, end, coverage))
    return sorted(matches, key=lambda match: match[2])


def _match_sort_key(candidate: tuple[list[int], float, Template]) -> tuple:
    aligned, coverage, _ = candidate
    return -len(aligned), -coverage, aligned[-1] - aligned[0]


def _scan_batch(
    by_cue: dict[str, list[_CompiledTemplate]], min_coverage: float, texts: pa.Array
) -> pa.Array:
    cues = [
        *by_cue,
        *(variant for variant, canonical in SPELLINGS.items() if canonical in by_cue),
    ]
    cue_pattern = f"(^|[^a-z])({'|'.join(map(re.escape, cues))})([^a-z]|$)"
    candidate_texts = pc.if_else(
        pc.match_substring_regex(texts, cue_pattern, ignore_case=True), texts, None
    )
    matches = [
        _scan_text(by_cue, min_coverage, text) if text else []
        for text in candidate_texts.to_pylist()
    ]
    return pa.array(matches, pa.list_(MATCH_TYPE))
