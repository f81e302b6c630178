"""Compare built-in queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, run_sql
from tillbook.plans.catalog import discover_queries

QUERIES = discover_queries()

# The edge-case dataset would be rejected at the default defect threshold.
QUERY_OPTIONS = {"weekly_close": {"max_defect_share": 1.0}}

# These have no SQL equivalent. Each is tested separately against a brute-force implementation.
QUERIES_WITHOUT_SQL = {
    "adhoc_select_batch",
    "approx_active_stores",
    "approx_sales_quantiles",
    "factor_regression",
    "fuel_lift_significance",
    "learned_dept_season_forecast",
    "learned_next_week_forecast",
    "learned_upcoming_week",
    "proposed_date_repairs",
    "store_segments",
    "weekly_close",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Small queries are latency-bound, so run them concurrently."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir, **QUERY_OPTIONS.get(name, {})).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(request, results, name, data):
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    expected = run_sql(request.getfixturevalue(data), getattr(sql_module, name.upper()))
    assert_tables_equal(results[name, data].result(), expected)
    if data == "awkward_dir":
        assert expected.num_rows > 0


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_only_finite_values(results, name, data):
    for row in results[name, data].result().to_pylist():
        assert all(
            abs(value) < float("inf")
            for value in row.values()
            if isinstance(value, float)
        )
