"""Test patience diff alignment and license detection."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventmill.llm.license_templates import (
    BSD_CONDITIONS,
    PASSAGES,
    Template,
    standard_templates,
)
from eventmill.llm.licenses import align, longest_increasing_subsequence, scan_licenses
from eventmill.llm.queries import document_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    create_numbered_documents,
    generate_text,
)


def rises(values):
    return all(prev < curr for prev, curr in pairwise(values))


def collect_license_matches(spark, texts):
    matches = collect_by_id(
        scan_licenses(create_numbered_documents(spark, texts)), "licenses"
    )
    return [matches[doc_id] for doc_id in range(len(texts))]


@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert rises([i for i, _ in subsequence]) and rises(
        [value for _, value in subsequence]
    )
    assert not any(map(rises, combinations(values, len(subsequence) + 1)))


@given(st.text("abcdef"), st.text("abcdef"))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert rises([i for i, _ in pairs]) and rises([j for _, j in pairs])
    assert len(align(template, template)) == len(template)


def test_align_matches_repeated_words_between_anchors():
    assert align("x A q the B r the C".split(), "A the B the C".split()) == [
        (1, 0),
        (3, 1),
        (4, 2),
        (6, 3),
        (7, 4),
    ]


def test_each_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    texts = [
        f"{generate_text(1)}\n{template.text}\n{generate_text(2)}"
        for template in templates
    ]
    for template, matches in zip(
        templates, collect_license_matches(spark, texts), strict=True
    ):
        actual = [(match["license"], match["coverage"]) for match in matches]
        assert actual == [(template.license, 1)]


def test_detects_edited_and_repeated_notices_but_ignores_isolated_keywords(spark):
    edited_text = (
        PASSAGES[0].text.upper().replace("FREE OF CHARGE", "at no cost whatever")
    )
    notice = "Released under the MIT licence"
    texts = [
        f"// {edited_text}".replace("\n", "\n// "),
        f"\U0001f600 {LONG_TEXT} {notice}. {notice}. All rights reserved.",
        "The gnu is reserved. Mit der Apache ging es; all 3 under the table had a license to sing.",
    ]
    (edited_match,), repeated_matches, keyword_matches = collect_license_matches(
        spark, texts
    )
    assert edited_match["license"] == "MIT" and 0.9 < edited_match["coverage"] < 1
    spans = [texts[1][match["start"] : match["end"]] for match in repeated_matches]
    assert spans == [notice, notice, "All rights reserved"]
    assert keyword_matches == []
    families = collect_by_id(
        scan_licenses(create_numbered_documents(spark, texts)), "license_family"
    )
    assert families == {0: "permissive", 1: "proprietary", 2: None}


def test_long_passage_detection_tolerates_single_word_edits(spark):
    # The modified license paragraphs are synthetic test data.
    passages = {
        "MIT": PASSAGES[0].text,
        "ISC": PASSAGES[1].text,
        "BSD-2-Clause": BSD_CONDITIONS,
    }
    spellings = ("sub license", "sub-license", "sublicence")
    cases = [
        ("MIT", passages["MIT"].replace("sublicense", spelling))
        for spelling in spellings
    ]
    for name, text in passages.items():
        words = text.split()
        cases += [
            (name, " ".join(words[:i] + words[i + 1 :])) for i in range(len(words))
        ]
    results = collect_license_matches(
        spark, [f"{generate_text(1)} {text} {generate_text(2)}" for _, text in cases]
    )
    assert [[match["license"] for match in matches] for matches in results] == [
        [name] for name, _ in cases
    ]


def test_document_licenses_returns_exactly_the_declared_licenses(
    spark, typical_data, corpus
):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT License",
        "all-rights-reserved": "All rights reserved",
    }
    expected = {
        doc_id: ",".join(name for name, phrase in phrases.items() if phrase in text)
        for doc_id, text in collect_by_id(corpus, "text").items()
    }
    assert (
        collect_by_id(document_licenses(spark, typical_data), "license_ids") == expected
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scanned_df = scan_licenses(odd_docs).select("licenses", "license_family")
    assert scanned_df.collect() == [([], None)] * len(EDGE_CASE_ROWS)
    assert scan_licenses(no_docs).collect() == []
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(
            no_docs, [Template("own", "permissive", "Do as you like", ("whatever",))]
        )
