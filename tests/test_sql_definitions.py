"""Tests that every query with a SQL definition returns the same rows as that SQL.

Each query is compared on realistic tables, and on edge-case tables with settings that segment all histories. Query
planning dominates the runtime on tables this small, so the selected comparisons run concurrently in a thread pool.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termtrail.queries.catalog import QUERIES
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    configured,
    get_sql_definition,
)

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, tables, awkward_tables):
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    large_table_session = spark.newSession()
    setups = {
        "realistic": (spark, tables("sf0.01")),
        "awkward": (large_table_session, awkward_tables),
    }

    def compare(name, data):
        session, input_dir = setups[data]
        assert_matches_sql(session, QUERIES[name], input_dir)

    with configured(large_table_session, LARGE_TABLE_CONF), ThreadPoolExecutor(
        4
    ) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["realistic", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
