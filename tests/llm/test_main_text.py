"""Test boosted trees, tree decoding and end-to-end main text extraction on synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmill.llm.boosting import BoostedTrees
from eventmill.llm.main_text import (
    decode_tree,
    extract_main_text,
    main_texts,
    train_extractor,
)
from eventmill.llm.page_layouts import compose_page, generate_synthetic_pages
from eventmill.sources.datasets import load
from tests.llm.support import (
    LONG_TEXT,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
)

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
OTHER = generate_text(3, 55)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">Shop</a></ul>'
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>
        <h1>A title</h1></header><p>{FIRST}<aside><p>{OTHER}</aside><p>{SECOND}</article>
        <section id="comments"><h2>Replies</h2><article><p>{OTHER}</article></section></main>
        <footer><p>{OTHER}</footer>""",
    "classes": f"""<div class="cookieBanner">{OTHER}</div><div id="top-menu">{LINKS}</div>
        <div class="wrap has-sidebar"><div class="post"><h1>A title</h1><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><p>{SECOND}</p></div><div class="sidebar"><p>{OTHER}</p>
        </div></div><div class="comment-list"><div><p>{OTHER}</p></div><div><p>{OTHER}</p></div>
        </div><form><p>Sign up for our letter</p><button>Go</button></form>""",
    "no hints": f"""<div>{LINKS}</div><div><div><h1>A title</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div><h3>More</h3>{LINKS}</div></div><div>Copyright by nobody</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>A title</h1>{FIRST}<br><br>{SECOND}</table>
        <div class="foot">Contact and imprint</div>""",
}
tree_nodes = st.tuples(st.integers(0, 7), st.booleans(), st.integers(-9, 9))
markup = st.sampled_from(
    [*'<>/ &#;![]-="x', "<p", "</div>", "<li>", "<svg>", "<a>", "&#x"]
)


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((5, 6000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = BoostedTrees.fit(features[:, :4000], labels[:4000], trees=20, depth=3)
    assert np.mean((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.96


@settings(deadline=None)
@given(st.lists(tree_nodes, min_size=1, max_size=8))
def test_decode_tree_finds_optimal_consistent_selection(nodes):
    parents = np.array(
        [parent % max(node, 1) for node, (parent, _, _) in enumerate(nodes)]
    )
    is_text = np.array(
        [text and node not in parents for node, (_, text, _) in enumerate(nodes)]
    )
    scores = np.array([score for *_, score in nodes], float)

    def is_consistent(selected):
        has_selected_child = np.isin(np.arange(len(nodes)), parents[1:][selected[1:]])
        return (selected[parents] & (is_text | has_selected_child))[selected].all()

    candidates = filter(
        is_consistent, map(np.array, product([False, True], repeat=len(nodes)))
    )
    decoded = decode_tree(parents, is_text, scores)
    assert is_consistent(decoded)
    assert scores @ decoded == max(scores @ candidate for candidate in candidates)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    page = f"<html><head><title>A title - Site</title></head><body>{LAYOUTS[layout]}"
    assert main_texts(model, pa.array([page])).to_pylist() == [
        f"A title\n{FIRST}\n{SECOND}"
    ]


def test_extracts_main_text_from_held_out_synthetic_pages(model):
    pages, texts = zip(*map(compose_page, range(10_000, 10_300)), strict=True)
    intersection_size = union_size = 0
    for actual, expected in zip(
        main_texts(model, pa.array(pages)).to_pylist(), texts, strict=True
    ):
        actual = set(actual.splitlines())
        expected = set(expected.splitlines())
        intersection_size = intersection_size + len(actual & expected)
        union_size = union_size + len(actual | expected)
    assert intersection_size / union_size > 0.95


def test_extracts_article_from_every_dataset_page(spark, typical_data, model):
    def extract_article_text(page):
        inner_html = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = load(spark, typical_data, "pages")
    expected = {
        page_id: extract_article_text(page)
        for page_id, page in collect_by_id(pages, "html", "page_id").items()
    }
    assert collect_by_id(extract_main_text(pages, model), "text", "page_id") == expected


@settings(deadline=None)
@given(st.lists(markup))
def test_tolerates_malformed_html(model, fragments):
    assert len(main_texts(model, pa.array(["".join(fragments), "<p>next"]))) == 2


def test_handles_edge_cases_and_empty_input(spark, model):
    hidden_html = "<script>let a = '</p>'</script><!-- note --><span hidden>no</span><style>p{}</style>"
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        f"<article><p>a&amp;b \n <i>&#233;</i>{hidden_html}x&nbsp;{FIRST}": f"a&b éx {FIRST}",
        f"<article><p>{LONG_TEXT}<p>{FIRST}": f"{LONG_TEXT}\n{FIRST}",
        "<div>" * 5_000 + f"<article><p>{FIRST}": FIRST,
    }
    rows = [(page_id, None, page) for page_id, page in enumerate(expected_by_html)] * 2
    pages = spark.createDataFrame(rows, "page_id long, text int, html string")
    extracted_df = extract_main_text(with_conflicting_columns(pages), model).select(
        "page_id", "text"
    )
    assert sorted(extracted_df.collect()) == sorted(
        [*enumerate(expected_by_html.values())] * 2
    )
    assert extract_main_text(pages.limit(0), model).collect() == []
