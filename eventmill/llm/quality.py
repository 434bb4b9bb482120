"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
their accuracies from their agreement (Dawid and Skene; Ratner et al., "Data programming"). The
posterior labels then train a linear classifier on hashed features, which also scores documents on
which all labelling functions abstain.
"""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmill.llm.linear import HashedClassifier, fit_classifier
from eventmill.llm.runtime import make_arrow_udf, sanitize_text
from eventmill.llm.words import (
    Words,
    classify_code_points,
    code_points,
    to_list_array,
    mix64,
    apply_in_chunks,
    previous,
    segment_sums,
)

GOOD, JUNK = 1, -1

# Character classes.
LETTER, CAPITAL, DIGIT, PUNCTUATION, EMPHASIS, SYMBOL = range(6)
# Bit flags for word-level flaws. A word with none of the first four is well-formed.
LETTERLESS, SYMBOLIC, SHOUTED, NOISY, STUTTERED, ECHOED = (1 << bit for bit in range(6))
MALFORMED_MASK = LETTERLESS | SYMBOLIC | SHOUTED | NOISY
NUM_FLAW_COMBINATIONS = 2 * ECHOED
# A word is flagged ECHOED if it ends an n-gram of this length that occurred earlier in the text.
REPETITION_WORDS = 3
# Flaw ratios are smoothed by adding this many unflagged words to each text's word count.
SMOOTHING_PSEUDOCOUNT = 10

# Prior accuracy of each labelling function, and the weight of that prior in votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.9, 20
MAX_ITERATIONS, TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class Flaws:
    """Word counts per combination of flaw flags for each text in a batch."""

    counts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Flaws":
        """Count ``words`` by text and combination of flaw flags."""
        bin_indices = words.owners * NUM_FLAW_COMBINATIONS + word_flaw_flags(words)
        counts = np.bincount(
            bin_indices, minlength=len(words.counts) * NUM_FLAW_COMBINATIONS
        )
        return cls(counts.reshape(-1, NUM_FLAW_COMBINATIONS))

    def share(self, flaw_mask: int) -> np.ndarray:
        """Return each text's smoothed fraction of words with any flag in ``flaw_mask``."""
        flagged_counts = self.counts[
            :, np.arange(NUM_FLAW_COMBINATIONS) & flaw_mask > 0
        ]
        return flagged_counts.sum(axis=1) / (
            self.counts.sum(axis=1) + SMOOTHING_PSEUDOCOUNT
        )


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that emits ``vote`` where ``applies`` is true and abstains otherwise."""

    name: str
    vote: int
    applies: Callable[[Flaws], np.ndarray]


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", JUNK, lambda flaws: flaws.share(SYMBOLIC) > 0.2),
    LabellingFunction("separators", JUNK, lambda flaws: flaws.share(LETTERLESS) > 0.25),
    LabellingFunction("shouting", JUNK, lambda flaws: flaws.share(SHOUTED) > 0.3),
    LabellingFunction("punctuation_runs", JUNK, lambda flaws: flaws.share(NOISY) > 0.2),
    LabellingFunction("stutter", JUNK, lambda flaws: flaws.share(STUTTERED) > 0.2),
    LabellingFunction(
        "repeated_phrases", JUNK, lambda flaws: flaws.share(ECHOED) > 0.6
    ),
    LabellingFunction(
        "few_plain_words",
        JUNK,
        lambda flaws: flaws.share(MALFORMED_MASK | STUTTERED) > 0.3,
    ),
    LabellingFunction(
        "plain_words",
        GOOD,
        lambda flaws: flaws.share(MALFORMED_MASK | STUTTERED) < 0.15,
    ),
    LabellingFunction(
        "fresh_prose", GOOD, lambda flaws: flaws.share(MALFORMED_MASK | ECHOED) < 0.2
    ),
    LabellingFunction(
        "calm_typography",
        GOOD,
        lambda flaws: flaws.share(SYMBOLIC | NOISY | STUTTERED) < 0.1,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labelling function's accuracy when it votes."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximisation on distinct vote patterns and their counts.

        Accuracies are clipped to at least 0.5, which rules out the label-flipped solution.
        """
        model = cls(0.5, np.full(patterns.shape[1], PRIOR_ACCURACY))
        total_votes = counts @ (patterns != 0) + PRIOR_VOTES
        for _ in range(MAX_ITERATIONS):
            expected_good = counts * model.posterior(patterns)
            correct_votes = expected_good @ (patterns == GOOD) + (
                counts - expected_good
            ) @ (patterns == JUNK)
            accuracies = np.maximum(
                0.5, (correct_votes + PRIOR_ACCURACY * PRIOR_VOTES) / total_votes
            )
            max_delta = np.abs(accuracies - model.accuracies).max()
            model = cls((expected_good.sum() + 1) / (counts.sum() + 2), accuracies)
            if max_delta < TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each document is good, given its row of votes."""
        return 1 / (
            1 + np.exp(-_log_odds(self.good_share) - votes @ _log_odds(self.accuracies))
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the classifier trained on its probabilistic labels."""

    label_model: LabelModel
    scorer: HashedClassifier

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good, or 0 if it has no words."""
        return pa.array(apply_in_chunks(self._scores, texts))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        return np.where(words.counts > 0, self.scorer.posteriors(words)[:, 0], 0.0)


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = 5000,
) -> QualityModel:
    """Train a quality model on the ``text`` column. Null and blank texts get no votes.

    Votes are aggregated over all documents. Each labelling function votes or abstains, so at most
    ``2 ** len(labellers)`` patterns are collected to the driver. The classifier is fitted on at
    most ``sample_size`` documents. Empty input gives a model that scores every non-blank text 0.5.
    """
    vote_udf = make_arrow_udf(
        docs.sparkSession, partial(_vote_lists, labellers), "array<tinyint>"
    )
    doc_votes = docs.select(vote_udf(sanitize_text()).alias("votes"))
    pattern_counts = sorted(doc_votes.groupBy("votes").count().collect())
    label_model = LabelModel.fit(
        np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(labellers)),
        np.array([count for _, count in pattern_counts]),
    )

    def compute_soft_labels(batch: pa.RecordBatch) -> np.ndarray:
        good_prob = label_model.posterior(
            apply_labelling_functions(labellers, batch["text"])
        )
        return np.column_stack([good_prob, 1 - good_prob])

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return QualityModel(
        label_model,
        fit_classifier(texts, _features, compute_soft_labels, 2, sample_size),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) for the full ``text`` and ``kept`` (score >= ``threshold``).

    Null and blank texts score 0. Identical texts, including duplicate rows, get identical scores.
    Existing output columns are overwritten, others pass through, and empty input stays empty.
    """
    score = make_arrow_udf(docs.sparkSession, model.scores, "double")(sanitize_text())
    return docs.withColumns({"quality_score": score, "kept": score >= threshold})


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks ``kept``, with columns unchanged."""
    score = make_arrow_udf(docs.sparkSession, model.scores, "double")(sanitize_text())
    return docs.filter(score >= threshold)


def apply_labelling_functions(
    labellers: Sequence[LabellingFunction], texts: pa.Array
) -> np.ndarray:
    """Return ``GOOD``, ``JUNK`` or 0 (abstain) for each text and labelling function."""
    return apply_in_chunks(partial(_vote_matrix, labellers), texts)


def word_flaw_flags(words: Words) -> np.ndarray:
    """Return a bitmask of flaw flags for each word."""
    codepoints, offsets = code_points(words.vocabulary)
    char_classes = classify_code_points(codepoints, _classify_character)
    letter_counts, capital_counts, emphasis_counts, symbol_counts = (
        segment_sums(char_classes == char_class, offsets)
        for char_class in (LETTER, CAPITAL, EMPHASIS, SYMBOL)
    )
    shape_flags = (
        LETTERLESS * (letter_counts + capital_counts == 0)
        + SYMBOLIC * (symbol_counts > 0)
        + SHOUTED * ((capital_counts > 1) & (letter_counts == 0))
        + NOISY * (emphasis_counts + symbol_counts > 1)
    )
    ngram_hashes = words.phrase_hashes(REPETITION_WORDS) + mix64(
        words.owners.astype(np.uint64)
    )
    is_repeated_ngram = np.ones(len(ngram_hashes), bool)
    # Dictionary codes are assigned in order, so an n-gram is new where their running maximum rises.
    codes = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    is_repeated_ngram[
        np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    ] = False
    repeats_previous = words.hashes == previous(words.hashes, words.offsets)
    return (
        shape_flags[words.codes]
        + STUTTERED * repeats_previous
        + ECHOED * is_repeated_ngram
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CAPITAL if category == "Lu" else LETTER
    if category[0] == "N":
        return DIGIT
    if character in "!?":
        return EMPHASIS
    return (
        PUNCTUATION if category[0] in "PZ" and character not in "#%&*@\\_{}" else SYMBOL
    )


def _features(words: Words) -> list[np.ndarray]:
    """Extract per-word features: word hash, flaw flags and shape bigram with the previous word."""
    flaw_flags = word_flaw_flags(words).astype(np.uint64)
    shape_flags = flaw_flags & MALFORMED_MASK
    return [
        words.folded_hashes,
        flaw_flags,
        shape_flags * NUM_FLAW_COMBINATIONS + previous(shape_flags, words.offsets),
    ]


def _vote_matrix(labellers: Sequence[LabellingFunction], texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    flaws = Flaws.of(words)
    has_words = words.counts > 0
    votes = [
        labeller.vote * (labeller.applies(flaws) & has_words) for labeller in labellers
    ]
    return np.column_stack(votes).astype(np.int8)


def _vote_lists(labellers: Sequence[LabellingFunction], texts: pa.Array) -> pa.Array:
    return to_list_array(
        np.arange(len(texts) + 1) * len(labellers),
        apply_labelling_functions(labellers, texts).ravel(),
    )


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
