"""Identify the language of a text and of each span in mixed-language text.

A word's script determines its candidate languages, which are scored with naive Bayes over character
n-grams. Viterbi decoding of these scores, with a penalty for each language switch, labels the
spans. The text is labelled with the language that covers the most letters.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.llm.linear import softmax
from eventmill.llm.runtime import (
    make_arrow_udf,
    map_batches,
    sanitize_text,
    with_struct_fields,
)
from eventmill.llm.words import (
    GOLDEN_GAMMA,
    Words,
    classify_code_points,
    code_points,
    to_list_array,
    mix64,
    lengths_to_offsets,
    previous,
    segment_sums,
    to_utf8_buffer,
)

UNDETERMINED = "und"
# Unicode ranges of the major scripts. All other letters map to OTHER_SCRIPT.
SCRIPTS = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)),
}
NO_SCRIPT, OTHER_SCRIPT = 0, len(SCRIPTS) + 1
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.05

MAX_NGRAM_ORDER = 4
BUCKETS = 2**16
MAX_LANGUAGES = 256
# Smoothing: the probability mass spread uniformly over all n-grams, including unseen ones.
UNSEEN_SHARE = 0.01
# Cap one word's penalty against a candidate, so a name or typo does not force a language switch.
MAX_EVIDENCE = 8.0
EXCLUDED_SCORE = -1e4
RESULT_SCHEMA = (
    "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
)


@dataclass(frozen=True)
class _Spellings:
    """Hashed n-grams over each distinct word's lowercase letters and an end-of-word marker."""

    grams: list[
        np.ndarray
    ]  # bucket of the n-gram ending at each letter, one array per order
    offsets: np.ndarray
    scripts: np.ndarray  # script of each word's first letter

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "_Spellings":
        chars, offsets = code_points(pc.utf8_lower(vocabulary))
        is_letter = classify_code_points(chars, str.isalpha) > 0
        ends = lengths_to_offsets(is_letter)[offsets]
        letters = np.insert(chars[is_letter], ends[1:], ord(" "))
        offsets = ends + np.arange(len(ends))
        ngrams = []
        hashes = np.zeros(len(letters), np.uint64)
        for order in range(MAX_NGRAM_ORDER):
            hashes = mix64((previous(hashes, offsets) + order) * GOLDEN_GAMMA + letters)
            ngrams.append((hashes & (BUCKETS - 1)).astype(np.intp))
        return cls(
            ngrams, offsets, classify_code_points(letters[offsets[:-1]], _detect_script)
        )

    @property
    def letters(self) -> np.ndarray:
        return np.diff(self.offsets) - 1


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities and supported scripts for each language."""

    languages: list[str]
    log_chances: np.ndarray  # buckets x languages
    candidates: np.ndarray  # scripts x languages

    def word_scores(self, features: _Spellings) -> np.ndarray:
        """Return the log probability per word and language, relative to the best candidate."""
        log_probs = sum(self.log_chances[buckets] for buckets in features.grams)
        allowed = self.candidates[features.scripts]
        scores = np.where(
            allowed,
            segment_sums(log_probs, features.offsets) / MAX_NGRAM_ORDER,
            -np.inf,
        )
        relative_scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), -MAX_EVIDENCE
        )
        return np.where(allowed, relative_scores, EXCLUDED_SCORE).astype(np.float32)

    def identify(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Return ``lang_pred, score, spans`` for each text."""
        words = Words.of(texts)
        features = _Spellings.of(words.vocabulary)
        num_langs = len(self.languages)
        alpha_indices = np.flatnonzero(features.letters[words.codes])
        codes = words.codes[alpha_indices]
        doc_indices = words.owners[alpha_indices]
        offsets = np.searchsorted(alpha_indices, words.offsets)
        scores = self.word_scores(features)[codes]
        path = viterbi(scores, offsets, switch_penalty)

        letter_counts = np.bincount(
            doc_indices * num_langs + path,
            features.letters[codes],
            len(texts) * num_langs,
        )
        letter_counts = letter_counts.reshape(-1, num_langs)
        top_lang = letter_counts.argmax(axis=1)
        coverage = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)
        posterior = softmax(
            segment_sums(scores * (path == top_lang[doc_indices])[:, None], offsets)
        )
        posterior = posterior[np.arange(len(texts)), top_lang] * (
            self.languages != [UNDETERMINED]
        )

        span_keys = doc_indices * num_langs + path
        first = np.flatnonzero(np.diff(span_keys, prepend=-1))
        last = np.flatnonzero(np.diff(span_keys, append=-1))
        starts = words.starts[alpha_indices]
        ends = starts[last] + pc.binary_length(words.vocabulary).to_numpy()[codes[last]]
        start, end = _to_code_point_offsets(
            texts, doc_indices[first], starts[first], ends
        )
        names = pa.array([*self.languages, UNDETERMINED])
        spans = pa.record_batch(
            {"start": start, "end": end, "lang": names.take(path[first])}
        )
        result = {
            "lang_pred": names.take(np.where(coverage > 0, top_lang, num_langs)),
            "score": coverage * posterior,
            "spans": to_list_array(
                np.searchsorted(first, offsets), spans.to_struct_array()
            ),
        }
        return pa.record_batch(result).to_struct_array()


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train a model on the n-gram and script counts of each full ``text`` with a non-null ``lang``.

    Counts are pre-aggregated before the shuffle, so a dominant language does not become a hot key.
    One row per language and bucket is collected to the driver. Raises ``ValueError`` for more than
    ``MAX_LANGUAGES`` languages. If the labelled text has no letters, the model only predicts
    ``und``.
    """
    labelled = labelled.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the labelled table has more than {MAX_LANGUAGES} languages")
    frequencies = map_batches(
        labelled, _count_ngrams_and_scripts, "lang string, cell bigint, uses double"
    )
    frequencies = (
        frequencies.groupBy("lang", "cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    languages = sorted(frequencies["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((BUCKETS + OTHER_SCRIPT + 1, len(languages)))
    lang_ids = pc.index_in(frequencies["lang"], pa.array(languages)).to_numpy()
    counts[frequencies["cell"].to_numpy(), lang_ids] = frequencies["uses"].to_numpy()
    parts = np.split(counts, [BUCKETS])
    ngram_probs, script_probs = (
        part / np.maximum(part.sum(axis=0), 1) for part in parts
    )
    candidates = script_probs >= MIN_SCRIPT_SHARE
    # Allow every language for scripts that have no known candidates.
    candidates[~candidates.any(axis=1)] = True
    log_probs = np.log((1 - UNSEEN_SHARE) * ngram_probs + UNSEEN_SHARE / BUCKETS)
    return LanguageModel(languages, log_probs.astype(np.float32), candidates)


def identify_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, predicted only from each row's full ``text``.

    A span has ``start``, ``end`` (0-based code point offsets, end exclusive) and ``lang``. The
    score is the predicted language's fraction of the letters times its posterior over those words.
    Text that is null or has no letters gets ``und``, a score of 0 and no spans. Ties are broken by
    language name, so results are deterministic.
    Existing result columns are overwritten and others pass through. Empty input produces empty
    output.
    """
    identify_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: model.identify(texts, switch_penalty),
        RESULT_SCHEMA,
    )
    return with_struct_fields(
        docs, identify_udf(sanitize_text()), "lang_pred", "score", "spans"
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best-path state for each row of ``scores``; ``offsets`` delimits the sequences.

    Sequences are sorted longest first and decoded together, so each Python iteration is vectorized
    over the whole batch.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    path_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    backpointers = np.empty(scores.shape, np.uint8)
    states = np.arange(scores.shape[1], dtype=np.uint8)
    for step, count in enumerate(active_counts):
        rows = starts[:count] + step
        best_states = path_scores[:count].argmax(axis=1, keepdims=True)
        relative_scores = path_scores[:count] - path_scores[:count].max(
            axis=1, keepdims=True
        )
        backpointers[rows] = np.where(relative_scores >= -penalty, states, best_states)
        path_scores[:count] = np.maximum(relative_scores, -penalty) + scores[rows]
    path = np.empty(len(scores), np.intp)
    current = path_scores.argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        rows = starts[:count] + step
        path[rows] = current[:count]
        current[:count] = backpointers[rows, current[:count]]
    return path


def _detect_script(character: str) -> int:
    if not character.isalpha():
        return NO_SCRIPT
    for script_id, ranges in enumerate(SCRIPTS.values(), 1):
        if any(low <= ord(character) <= high for low, high in ranges):
            return script_id
    return OTHER_SCRIPT


def _to_code_point_offsets(
    texts: pa.Array, doc_indices: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets within a batch to code point offsets within each text."""
    data, offsets = to_utf8_buffer(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    positions = offsets[doc_indices], *byte_offsets
    doc_starts, *char_offsets = (
        pos - np.searchsorted(continuations, pos) for pos in positions
    )
    return [(pos - doc_starts).astype(np.int32) for pos in char_offsets]


def _count_ngrams_and_scripts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count n-gram buckets and scripts per language. Script indices are offset by ``BUCKETS``."""
    batch = batch.sort_by("lang")
    languages = batch["lang"].dictionary_encode()
    bounds = np.searchsorted(
        languages.indices, np.arange(len(languages.dictionary) + 1)
    )
    counts = np.zeros(
        (len(languages.dictionary), BUCKETS + OTHER_SCRIPT + 1), np.float64
    )
    for lang_counts, (start, end) in zip(counts, pairwise(bounds), strict=True):
        words = Words.of(batch["text"][start:end])
        features = _Spellings.of(words.vocabulary)
        word_counts = np.bincount(words.codes) * (features.letters > 0)
        lang_counts += np.bincount(
            BUCKETS + features.scripts, word_counts, len(lang_counts)
        )
        for buckets in features.grams:
            lang_counts += np.bincount(
                buckets, np.repeat(word_counts, features.letters + 1), len(lang_counts)
            )
    lang_ids, feature_ids = counts.nonzero()
    names = languages.dictionary.take(lang_ids)
    return pa.record_batch(
        {"lang": names, "cell": feature_ids, "uses": counts[lang_ids, feature_ids]}
    )
