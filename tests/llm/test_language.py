"""Test language identification on monolingual and mixed-language texts."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmill.llm.language import identify_language, train_language_model, viterbi
from eventmill.llm.queries import document_languages
from eventmill.llm.words import lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    document,
    documents,
    create_numbered_documents,
    generate_text,
)
from tests.support import collect_records, collect_tuples

word_scores = st.tuples(*[st.integers(-9, 0)] * 3)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        document(seed, generate_text(seed, 200, lang), lang)
        for seed in range(5)
        for lang in SYLLABLES
    ]
    return train_language_model(documents(spark, rows))


@settings(deadline=None)
@given(
    st.lists(st.lists(word_scores, max_size=5), min_size=1, max_size=4),
    st.integers(0, 9),
)
def test_viterbi_finds_optimal_path_for_each_sequence(sequences, penalty):
    def score_path(scores, path):
        switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            sum(row[state] for row, state in zip(scores, path, strict=True))
            - penalty * switches
        )

    offsets = lengths_to_offsets(list(map(len, sequences)))
    paths = viterbi(
        np.array(sum(sequences, []), float).reshape(-1, 3), offsets, penalty
    )
    for scores, (start, end) in zip(sequences, pairwise(offsets), strict=True):
        best_score = max(
            score_path(scores, path) for path in product(range(3), repeat=len(scores))
        )
        assert score_path(scores, paths[start:end]) == best_score


def test_spans_split_on_language_switch_but_ignore_isolated_foreign_word(spark, model):
    english = f"{generate_text(50, 40)} schung {generate_text(51, 40)}"
    german = generate_text(52, 20, "de")
    text = f"{english}\n{german} — ровно."
    (row,) = collect_records(
        identify_language(create_numbered_documents(spark, [text]), model)
    )
    spans = [(span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]]
    assert spans == [("en", english), ("de", german), ("ru", "ровно.")]
    assert row["lang_pred"] == "en" and 0.7 < row["score"] < 0.85


def test_unseen_letters_fall_back_to_unicode_script(spark, model):
    predictions_df = identify_language(
        create_numbered_documents(spark, ["жщ", "中文"]), model
    )
    (_, cyrillic_lang, cyrillic_score), (_, han_lang, han_score) = collect_tuples(
        predictions_df, "doc_id", "lang_pred", "score"
    )
    assert (cyrillic_lang, cyrillic_score) == ("ru", 1)
    assert han_lang in SYLLABLES and han_score < 0.9


def test_held_out_accuracy(spark, typical_data, corpus):
    rows = collect_records(document_languages(spark, typical_data))
    languages = collect_by_id(corpus, "lang")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    is_correct = [
        row["lang_pred"] == languages[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(languages) and np.mean(is_correct) > 0.98


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = collect_records(identify_language(odd_docs, train_language_model(odd_docs)))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        actual = row["lang_pred"], row["score"], len(row["spans"])
        assert actual == (("en", 1, 1) if has_letter else ("und", 0, 0))
    empty_model = train_language_model(no_docs)
    assert identify_language(no_docs, empty_model).collect() == []
    assert set(
        collect_tuples(identify_language(odd_docs, empty_model), "lang_pred", "score")
    ) == {("und", 0)}
