"""Corpus fixtures shared by the operator tests."""

import pytest

from eventmill.sources.datasets import load
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus(spark, typical_data):
    return load(spark, typical_data, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return documents with nulls, blank and very long texts, duplicates and name collisions."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
