"""Compare every query that has reference SQL with DuckDB on typical, edge-case and empty tables."""

import re
from importlib import import_module

import pytest

from rxmill.plans.catalog import get_named_queries
from tests.helpers import assert_matches_sql, side_by_side

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in get_named_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(spark, folder):
    def compare(name):
        query, sql = QUERIES_WITH_SQL[name]
        result = query(spark, folder)
        assert_matches_sql(result, folder, sql)
        return result

    with side_by_side(compare, QUERIES_WITH_SQL) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_and_uses_only_equi_joins(
    comparisons, name, capsys
):
    comparisons[name].result().explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)
