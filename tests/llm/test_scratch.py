"""Test that near-duplicate searches delete all scratch tables except those their results depend on."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from eventmill.llm.embedding_duplicates import near_duplicate_vectors
from eventmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from eventmill.llm.runtime import ScratchStorage
from eventmill.sources.workspace import shared_folder
from tests.llm.support import create_numbered_documents, generate_text
from tests.support import collect_tuples


def list_scratch_tables(spark):
    return set(Path(urlparse(shared_folder(spark)).path).glob("*/table-*"))


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the scratch tables created during the test that still exist."""
    shared_folder(spark)
    initial_tables = list_scratch_tables(spark)
    return lambda: len(list_scratch_tables(spark) - initial_tables)


def test_clear_preserves_tables_of_other_instances(spark, new_tables):
    scratch = ScratchStorage(spark, "test")
    other_scratch = ScratchStorage(spark, "test")
    copied_df = other_scratch.store(scratch.store(spark.range(2)))
    scratch.clear()
    assert (new_tables(), collect_tuples(copied_df)) == (1, [(0,), (1,)])


@pytest.mark.parametrize(
    ("search", "tables", "ids"),
    [(near_duplicate_groups, 2, [0, 1, 2, 3]), (drop_near_duplicates, 1, [0, 3])],
)
def test_text_search_deletes_intermediate_tables(
    spark, new_tables, search, tables, ids
):
    text = generate_text(0, 100)
    result_df = search(
        create_numbered_documents(
            spark, [text, text, f"{text} and more", generate_text(1, 100)]
        )
    )
    assert new_tables() == tables
    assert collect_tuples(result_df, "doc_id") == [(doc_id,) for doc_id in ids]


def test_vector_search_deletes_intermediate_tables(spark, new_tables):
    rows = [(0, [1.0, 2.0], 1), (1, [1.0, 2.01], 1), (2, [2.0, -1.0], 1)]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    result_df = near_duplicate_vectors(vectors_df)
    assert new_tables() == 1
    assert collect_tuples(result_df) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]
