"""Tests for all built-in queries on a small dataset, boundary values and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from rollbook.analyses import sql as analyses
from rollbook.graph import sql as graph
from rollbook.plans import sql as plans
from rollbook.queries import QUERIES
from rollbook.sources import sql as sources
from rollbook.streaming import sql as streaming
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_sql,
)

STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (analyses, graph, plans, sources, streaming)
    if hasattr(module, name.upper())
}
# Physical operators that perform a cross join or run outside the JVM.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


class QueryResult(NamedTuple):
    plan: str
    columns: list[tuple[str, str]]
    rows: list[tuple]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently in one session, since each uses only one core on small tables."""

    def run_query(name: str) -> QueryResult:
        result_df = QUERIES[name](spark, data_dir)
        return QueryResult(
            physical_plan(result_df), result_df.dtypes, collect_rows(result_df)
        )

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcome" in item.fixturenames
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_query, name) for name in QUERIES if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(running_queries, name) -> QueryResult:
    return running_queries[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, outcome, data_dir):
    expected_columns, expected_rows = run_sql(data_dir, STATEMENTS[name])
    assert outcome.columns == expected_columns
    assert_same_rows(outcome.rows, expected_rows)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    name, outcome, data_dir, empty_dir
):
    if data_dir != empty_dir:
        assert outcome.rows
    elif name == "signup_forecast":
        assert [row[1:] for row in outcome.rows] == [(0, 0.0)] * 28
    else:
        assert not outcome.rows


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_cross_joins_or_python_udfs(name, outcome):
    assert [
        operator for operator in FORBIDDEN_OPERATORS if operator in outcome.plan
    ] == []


def test_finds_domains_over_threshold_in_medium_dataset(spark, medium_dir):
    result_df = QUERIES["domains_over_threshold"](spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, analyses.DOMAINS_OVER_THRESHOLD)
    assert not result_df.isEmpty()


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in docs
    ] == []
