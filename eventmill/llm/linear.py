"""A linear text classifier over hashed word features, trained on soft labels."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmill.llm.runtime import bounded_sample, map_batches
from eventmill.llm.words import Words, to_list_array, mix64, segment_sums

BUCKETS = 2**16
# Pseudocount added to the word count when averaging features, to limit confidence on short texts.
PRIOR_WORDS = 10
STEPS = 300
TEXTS_PER_STEP = 96
LEARNING_RATE = 0.5

# Returns one array per feature type, each with one uint64 value per word.
Featurizer = Callable[[Words], list[np.ndarray]]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class HashedClassifier:
    """Linear classifier that scores a text by the mean weight of its hashed word features."""

    featurize: Featurizer
    weights: np.ndarray  # buckets x classes
    bias: np.ndarray  # per class

    def posteriors(self, words: Words) -> np.ndarray:
        """Return the class probabilities for each text."""
        weights = sum(
            self.weights[buckets] for buckets in _buckets(self.featurize, words)
        )
        return softmax(
            self.bias + words.per_text(weights) / (words.counts + PRIOR_WORDS)[:, None]
        )


def fit_classifier(
    labelled_df: DataFrame,
    featurize: Featurizer,
    targets: Callable[[pa.RecordBatch], np.ndarray],
    n_classes: int,
    sample_size: int,
) -> HashedClassifier:
    """Train with AdaGrad on the ``text`` column of up to ``sample_size`` rows of ``labelled_df``.

    ``targets`` returns the class probabilities for a batch of rows. Texts are vectorized on the
    executors, so only sparse vectors and their labels are collected to the driver. Empty input
    produces a classifier that predicts a uniform distribution.
    """
    examples = map_batches(
        bounded_sample(labelled_df, sample_size),
        partial(_build_training_examples, featurize, targets),
        "buckets array<int>, values array<float>, target array<double>",
    ).toArrow()
    buckets, values, labels = (column.combine_chunks() for column in examples.columns)
    labels = labels.flatten().to_numpy().reshape(-1, n_classes)
    # The last row is the bias.
    weights = np.zeros((BUCKETS + 1, n_classes))
    squared_grad_sum = np.full((BUCKETS + 1, n_classes), 1e-4)
    rng = np.random.default_rng(0)
    for _ in range(STEPS if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=TEXTS_PER_STEP)
        batch_buckets = buckets.take(batch_indices)
        batch_values = values.take(batch_indices).flatten().to_numpy()[:, None]
        bucket_ids, offsets = (
            batch_buckets.flatten().to_numpy(),
            batch_buckets.offsets.to_numpy(),
        )
        logits = weights[-1] + segment_sums(weights[bucket_ids] * batch_values, offsets)
        errors = softmax(logits) - labels[batch_indices]
        feature_grads = np.repeat(errors, np.diff(offsets), axis=0) * batch_values
        gradient = np.column_stack(
            [
                np.bincount(bucket_ids, class_grads, BUCKETS)
                for class_grads in feature_grads.T
            ]
        )
        gradient = np.vstack([gradient, errors.sum(axis=0)])
        squared_grad_sum += gradient**2
        weights -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return HashedClassifier(
        featurize, weights[:-1].astype(np.float32), weights[-1].copy()
    )


def _buckets(featurize: Featurizer, words: Words) -> list[np.ndarray]:
    return [
        (mix64(values + np.uint64(feature_type << 56)) & (BUCKETS - 1)).astype(np.intp)
        for feature_type, values in enumerate(featurize(words), 1)
    ]


def _build_training_examples(
    featurize: Featurizer,
    targets: Callable[[pa.RecordBatch], np.ndarray],
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    flat_indices = [
        words.owners * BUCKETS + buckets for buckets in _buckets(featurize, words)
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_indices, buckets = np.divmod(flat_indices, BUCKETS)
    row_bounds = np.arange(len(batch) + 1)
    labels = targets(batch)
    offsets = np.searchsorted(text_indices, row_bounds)
    values = counts / (words.counts[text_indices] + PRIOR_WORDS)
    return pa.record_batch(
        {
            "buckets": to_list_array(offsets, buckets.astype(np.int32)),
            "values": to_list_array(offsets, values.astype(np.float32)),
            "target": to_list_array(row_bounds * labels.shape[1], labels.ravel()),
        }
    )
