"""Test that every query with an exact, deterministic result matches its reference SQL."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_query_sql_params

PACKAGES = "ingest quality gold features monitoring validation maintenance plans streaming".split()
MODULES = [
    (import_module(f"eventmill.{name}.queries"), import_module(f"eventmill.{name}.sql"))
    for name in PACKAGES
]


@pytest.mark.parametrize(("query", "sql"), get_query_sql_params(*MODULES))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
