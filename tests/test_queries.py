"""Test each query against its reference SQL statement, where one exists."""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from termweave.queries.catalog import all_queries
from tests.support.comparing import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, folders) -> dict[tuple[str, str], Future]:
    """Return a future for each selected test case. Cases run concurrently because each uses barely one core."""

    def compare_to_sql(name: str, data: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folders[data]), folders[data], SQL_STATEMENTS[name]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (case["name"], case["data"]): pool.submit(compare_to_sql, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("data", ["small", "odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if statement]
)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if not statement]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, folders, name
):
    assert QUERIES[name](spark, folders["empty"]).collect() == []
