"""Check that every built-in query with a reference SQL statement returns exactly the same result."""

import inspect

import pytest

from dwellmark.queries.catalogue import all_queries
from tests.support import assert_matches_sql


def get_queries_with_sql():
    for name, query in all_queries().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
