"""Tests comparing sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_rows_equal, collect_rows, run_sql
from tillbook.operators.estimates import QUANTILES, active_stores
from tillbook.plans import inputs
from tillbook.plans.inputs_sql import real_date
from tillbook.plans.sales import approx_active_stores, approx_sales_quantiles

EXACT_ACTIVE_STORES_SQL = f"""
SELECT dept, CAST(date_trunc('month', {real_date()}) AS DATE) AS month_start,
       count(*), count(DISTINCT store)
FROM dept_sales
WHERE store IS NOT NULL AND dept IS NOT NULL AND weekly_sales > 0 AND month_start IS NOT NULL
GROUP BY dept, ROLLUP (month_start)"""

SORTED_AMOUNTS_SQL = """
SELECT dept, list(weekly_sales ORDER BY weekly_sales) FROM dept_sales
WHERE weekly_sales IS NOT NULL GROUP BY dept"""


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    amounts = dict(collect_rows(run_sql(data_dir, SORTED_AMOUNTS_SQL)))
    estimates = collect_rows(approx_sales_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in estimates], [(d, len(a)) for d, a in amounts.items()]
    )
    for dept, count, *values in estimates:
        for quantile, value in zip(QUANTILES.values(), values, strict=True):
            min_rank = bisect_left(amounts[dept], value) + 1
            max_rank = bisect_right(amounts[dept], value)
            assert min_rank <= max_rank
            assert min_rank <= math.ceil((quantile + 0.001) * count)
            assert max_rank >= math.floor((quantile - 0.001) * count)


def test_active_store_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(data_dir, EXACT_ACTIVE_STORES_SQL))
    }
    estimated = {
        row[:3]: row[3] for row in collect_rows(approx_active_stores(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(4, 0.15 * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_duplicate_rows_do_not_change_active_store_estimates(spark, medium_dir):
    sales_df = inputs.sales(spark, medium_dir)
    expected_df, actual_df = (
        active_stores(df).drop("row_count")
        for df in (sales_df, sales_df.union(sales_df))
    )
    assert_rows_equal(actual_df, expected_df)


def test_active_store_estimates_are_within_tolerance_at_high_cardinality(spark):
    sales_df = spark.range(200_000).selectExpr(
        "id AS store",
        "id % 4 AS dept",
        "'08/01/2021' AS week_date",
        "1D AS weekly_sales",
    )
    estimates = [row[-1] for row in collect_rows(active_stores(sales_df))]
    assert estimates == pytest.approx([50_000] * 8, rel=0.05)
