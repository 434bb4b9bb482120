"""Tests for data mixing with soft domain assignments."""

from collections import Counter

import numpy as np
import pytest

from eventmill.llm import mixing
from eventmill.llm.queries import fit_language_mixture
from eventmill.operators import joins
from tests.llm.support import EDGE_CASE_ROWS, document, documents, generate_text
from tests.support import collect_records


@pytest.fixture(scope="module")
def docs(spark):
    """Mostly English documents from one dominant source; every tenth is half German and unlabelled."""
    rows = []
    for doc_id in range(900):
        lang = "de" if doc_id % 5 == 1 else "en"
        num_words = 20 + doc_id % 40
        text = generate_text(doc_id, num_words, lang)
        source = ("web", "web", "books")[doc_id % 3]
        if doc_id % 10 == 0:
            text = f"{text} {generate_text(doc_id, num_words, 'de')}"
            lang = None
        rows.append(document(doc_id, text, lang, source))
    return documents(spark, rows)


def tokens(rows, weight_fn):
    return sum(row["n_tokens"] * weight_fn(row) for row in rows)


def get_german_posterior(row):
    return (
        row["domain_posterior"]
        if row["domain"] == "de"
        else 1 - row["domain_posterior"]
    )


def test_expected_and_sampled_tokens_match_domain_and_source_targets(docs):
    targets = mixing.MixtureTargets(
        {"en": 1, "de": 1}, {"web": 2, "books": 3}, token_share=0.8
    )
    mixture = fit_language_mixture(docs, targets)
    rows = collect_records(mixing.assign_rates(docs, mixture))
    token_budget = 0.8 * tokens(rows, lambda row: 1)
    assert np.mean([row["domain"] == row["lang"] for row in rows if row["lang"]]) > 0.99
    assert sum(0.1 < get_german_posterior(row) < 0.9 for row in rows) > 20
    assert all(
        0 <= row["rate"] <= 4 and abs(row["copies"] - row["rate"]) < 1 for row in rows
    )
    for column, tolerance in (("rate", 0.01), ("copies", 0.08)):
        german_tokens = tokens(
            rows, lambda row, column=column: row[column] * get_german_posterior(row)
        )
        book_tokens = tokens(
            rows, lambda row, column=column: row[column] * (row["source"] == "books")
        )
        assert (german_tokens, book_tokens) == pytest.approx(
            (0.5 * token_budget, 0.6 * token_budget), rel=tolerance
        )
    sampled_df = mixing.resample(docs.repartition(3), mixture)
    assert sampled_df.columns == docs.columns
    copy_counts = dict(sampled_df.groupBy("doc_id").count().collect())
    assert copy_counts == {
        row["doc_id"]: row["copies"] for row in rows if row["copies"]
    }


def test_unreachable_target_is_capped_at_max_rate(docs):
    targets = mixing.MixtureTargets(
        source_weights={"books": 9, "web": 1, "absent": 0}, max_rate=1
    )
    rows = collect_records(
        mixing.assign_rates(docs, fit_language_mixture(docs, targets))
    )
    assert {row["rate"] for row in rows if row["source"] == "books"} == {1}
    assert np.mean([row["rate"] for row in rows if row["source"] == "web"]) < 0.6


def test_per_source_targets_are_met_at_high_cardinality(spark):
    sources = [
        *(f"host{n}" for n in range(1500)),
        *["hot"] * 600,
        *[None] * 30,
        *[""] * 5,
    ]
    rows = [
        document(n, generate_text(n, 10 + n % 30), source=name)
        for n, name in enumerate(sources)
    ]
    docs = documents(spark, rows)
    available_tokens = Counter()
    expected_tokens = Counter()
    for row in collect_records(
        mixing.assign_rates(docs, fit_language_mixture(docs, mixing.MixtureTargets()))
    ):
        available_tokens[row["source"]] += row["n_tokens"]
        expected_tokens[row["source"]] += row["n_tokens"] * row["rate"]
    scale = available_tokens.total() / sum(
        size**0.7 for size in available_tokens.values()
    )
    errors = [
        abs(expected_tokens[name] / (scale * size**0.7) - 1)
        for name, size in available_tokens.items()
    ]
    assert len(errors) == 1503
    assert max(errors) < 0.01


@pytest.mark.usefixtures("cluster_like")
def test_rates_match_with_and_without_broadcast_join(odd_docs, monkeypatch):
    model = mixing.train_domain_model(
        odd_docs.selectExpr("doc_id", "text", "lang AS domain")
    )

    def compute_rates():
        rates_df = mixing.assign_rates(
            odd_docs, mixing.fit_mixture(odd_docs, model, max_passes=2)
        )
        return [
            row.rate
            for row in rates_df.select("doc_id", "rate")
            .sort("doc_id", "rate")
            .collect()
        ]

    broadcast_rates = compute_rates()
    monkeypatch.setattr(joins, "fits_broadcast", lambda rows, limit: False)
    assert compute_rates() == pytest.approx(broadcast_rates)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    mixture = fit_language_mixture(odd_docs, mixing.MixtureTargets())
    rows = collect_records(mixing.assign_rates(odd_docs, mixture))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all((row["rate"] > 0) == bool((row["text"] or "").strip()) for row in rows)
    assert len({row["copies"] for row in rows if row["doc_id"] == 6}) == 1
    sampled_df = mixing.resample(odd_docs, mixture)
    assert (sampled_df.columns, sampled_df.count()) == (
        odd_docs.columns,
        sum(row["copies"] for row in rows),
    )
    assert (
        mixing.resample(
            no_docs, fit_language_mixture(no_docs, mixing.MixtureTargets())
        ).collect()
        == []
    )
