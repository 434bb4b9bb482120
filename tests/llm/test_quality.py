"""Tests for the weakly supervised quality classifier."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from eventmill.llm import quality
from eventmill.llm.queries import document_quality
from eventmill.llm.runtime import BATCH_BYTES
from eventmill.sources.datasets import load
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_numbered_documents,
    generate_text,
)


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random(50_000) < 0.7, quality.GOOD, quality.JUNK)[
        :, None
    ]
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.6
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_predictions_match_held_out_labels(spark, typical_data):
    predictions = collect_by_id(document_quality(spark, typical_data), "kept")
    labels = collect_by_id(load(spark, typical_data, "labels"), "quality")
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels.items() if is_good])
        > 0.99
    )
    assert (
        np.mean(
            [predictions[doc_id] for doc_id, is_good in labels.items() if not is_good]
        )
        < 0.1
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = create_numbered_documents(
        spark, [generate_text(seed, 1 + seed) for seed in range(80)]
    )
    assert (
        quality.drop_low_quality(docs, quality.train_quality_model(docs)).count() == 80
    )


def test_full_batch_scoring_uses_bounded_memory_and_matches_per_text_results(spark):
    texts = [
        None,
        "",
        *(generate_text(seed, 60 * seed) for seed in range(20)),
        "## | " * 300,
    ]
    model = quality.train_quality_model(create_numbered_documents(spark, texts))
    num_copies = BATCH_BYTES // pa.array(texts).nbytes
    batch = pa.array(texts * num_copies)
    for score_fn in (
        model.scores,
        lambda array: quality.apply_labelling_functions(
            quality.LABELLING_FUNCTIONS, array
        ),
    ):
        per_text_results = [
            score_fn(pa.array([text], pa.string())).tolist()[0] for text in texts
        ]
        tracemalloc.start()
        try:
            batch_results = score_fn(batch)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert batch_results.tolist() == per_text_results * num_copies
        assert peak_bytes < 4 * BATCH_BYTES


def test_handles_edge_case_rows(odd_docs):
    scored_df = quality.score_quality(odd_docs, quality.train_quality_model(odd_docs))
    assert (scored_df.columns, scored_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS),
    )
    scores = collect_by_id(scored_df, "quality_score")
    assert scores[1] == scores[2] == scores[3] == 0
    assert scores[6] == scores[7] > 0.5 < scores[8]


def test_model_trained_on_empty_input_returns_neutral_score(spark, no_docs):
    model = quality.train_quality_model(no_docs)
    assert quality.score_quality(no_docs, model).collect() == []
    assert collect_by_id(
        quality.score_quality(create_numbered_documents(spark, ["a"]), model),
        "quality_score",
    ) == {0: 0.5}
