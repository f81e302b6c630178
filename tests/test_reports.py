"""Test the standard reports against hand-computed results and check their invariants."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    make_feature_row,
    make_dataframe,
    collect_rows,
    run_sql,
    write_dataset,
)
from tillbook.operators.performance import best_and_worst, store_averages
from tillbook.operators.scorecard import (
    build_scorecard,
    build_standard_reports,
    store_measures,
)
from tillbook.operators.weeks import week_totals
from tillbook.plans import (
    accounts,
    accounts_sql,
    inputs,
    reports,
    reports_sql,
    sales,
    sales_sql,
    steps,
    steps_sql,
)
from tillbook.schemas import SALES

JAN_29 = "29/01/2010"
FEB_5 = "05/02/2010"
FEB_12 = "12/02/2010"
FEB_19 = "19/02/2010"

SALES_ROWS = [
    # The earliest date sorts last as a string; the last week has mixed holiday flags.
    (1, 1, JAN_29, 60.0, False),
    (1, 2, JAN_29, 40.0, False),
    (1, 1, FEB_5, 200.0, False),
    (1, 1, FEB_12, 250.0, True),
    (1, 2, FEB_12, 50.0, False),
    # Ties with store 1 on average sales, skips a week, and has a negative forecast.
    (2, 1, JAN_29, 350.0, False),
    (2, 1, FEB_12, 50.0, True),
    # Sums to zero.
    (3, 1, FEB_5, -10.0, False),
    (3, 1, FEB_12, 10.0, True),
    # A single non-holiday week.
    (4, 1, FEB_5, 80.0, False),
    # An invalid date with no matching feature row.
    (5, 1, FEB_5, 30.0, False),
    (5, 1, "-3028", 90.0, True),
    (None, 1, FEB_5, 10.0, False),
    (None, 1, FEB_12, 20.0, True),
]

READINGS = {
    # The week without sales raises the mean to 3, so a value of 3 is not flagged as high.
    1: {JAN_29: 1.0, FEB_5: 3.0, FEB_12: 4.0, FEB_19: 4.0},
    2: {JAN_29: None, FEB_5: 1.0, FEB_12: 3.0},
    3: {FEB_5: 1.0, FEB_12: 3.0},
    4: {FEB_5: 2.0},
    5: {JAN_29: 1.0, FEB_5: 3.0},
}

FACTOR_LIFTS = [(1, 50.0), (2, -75.0), (3, None), (5, 0.0)]
FACTOR_SUMMARY = [(50.0, -75.0, -8.333333)]

EXPECTED = {
    "store_avg_sales": [
        (None, 15.0),
        (1, 200.0),
        (2, 200.0),
        (3, 0.0),
        (4, 80.0),
        (5, 60.0),
    ],
    "best_worst_store": [(1, 200.0, 3, 0.0), (2, 200.0, 3, 0.0)],
    "fuel_lift_by_store": FACTOR_LIFTS,
    "fuel_lift_summary": FACTOR_SUMMARY,
    "temperature_lift_by_store": FACTOR_LIFTS,
    "temperature_lift_summary": FACTOR_SUMMARY,
    "unemployment_lift_by_store": FACTOR_LIFTS,
    "unemployment_lift_summary": FACTOR_SUMMARY,
    "holiday_lift_by_store": [(1, 25.0), (2, -75.0), (3, None), (5, 50.0)],
    "holiday_lift_summary": [(50.0, -75.0, 0.0)],
    "next_week_forecast": [
        (1, 200.0, date(2010, 2, 5), 300.0, date(2010, 2, 12), 400.0),
        (2, 350.0, date(2010, 1, 29), 50.0, date(2010, 2, 12), -250.0),
        (3, -10.0, date(2010, 2, 5), 10.0, date(2010, 2, 12), 30.0),
        (5, 90.0, None, 30.0, date(2010, 2, 5), -30.0),
    ],
}


@pytest.fixture(scope="module")
def by_hand_dir(tmp_path_factory):
    features = [
        make_feature_row(
            store, week, fuel_price=value, temperature=value, unemployment=value
        )
        for store, weeks in READINGS.items()
        for week, value in weeks.items()
    ]
    data_dir = tmp_path_factory.mktemp("by-hand")
    return write_dataset(data_dir, dept_sales=SALES_ROWS, store_features=features)


@pytest.fixture(scope="module")
def all_at_once(spark, by_hand_dir):
    tables = inputs.sales(spark, by_hand_dir), inputs.features(spark, by_hand_dir)
    return build_standard_reports(store_measures(*tables))


@pytest.mark.parametrize("name", EXPECTED)
def test_standalone_and_combined_reports_match_expected_rows(
    spark, by_hand_dir, all_at_once, name
):
    assert list(all_at_once) == list(EXPECTED)
    assert_rows_equal(getattr(reports, name)(spark, by_hand_dir), EXPECTED[name])
    assert_rows_equal(all_at_once[name], EXPECTED[name])


def test_best_and_worst_includes_ties_after_rounding(spark):
    amounts = {1: 9.004, 2: 8.996, None: 9.0, 3: 1.001, 4: 0.999, 5: 5.0, 6: None}
    sales_df = make_dataframe(
        spark, SALES, [(store, 1, FEB_5, a, False) for store, a in amounts.items()]
    )
    assert_rows_equal(
        best_and_worst(store_averages(week_totals(sales_df))),
        [(best, 9.0, worst, 1.0) for best in (1, 2, None) for worst in (3, 4)],
    )


def test_lifts_are_invariant_to_sales_scale_and_partitioning(spark, awkward_dir):
    sales_df = inputs.sales(spark, awkward_dir)
    features_df = inputs.features(spark, awkward_dir)
    doubled_df = sales_df.withColumn(
        "weekly_sales", F.col("weekly_sales") * 2
    ).repartition(7)
    expected, actual = (
        build_scorecard(store_measures(*tables)).drop("avg_sales", "next_week_sales")
        for tables in [
            (sales_df, features_df),
            (doubled_df, features_df.repartition(5)),
        ]
    )
    assert_rows_equal(actual, expected)


def test_constant_factor_is_never_flagged_high(spark, awkward_dir):
    for factor in ("unemployment", "cpi"):
        lifts = reports.compute_store_lifts(spark, awkward_dir, factor).filter(
            "store IN (10, 11, 12, 14)"
        )
        assert collect_rows(lifts.select(f"{factor}_weeks")) == [(0,)] * 4


@pytest.mark.parametrize(
    ("query", "statement", "keys"),
    [
        (reports.store_avg_sales, reports_sql.STORE_AVG_SALES, ["store"]),
        (reports.fuel_lift_by_store, reports_sql.FUEL_LIFT_BY_STORE, ["store"]),
        (reports.holiday_lift_by_store, reports_sql.HOLIDAY_LIFT_BY_STORE, ["store"]),
        (
            sales.browse_weeks_sorted,
            sales_sql.BROWSE_WEEKS_SORTED,
            ["row_no", "week_date"],
        ),
        (steps.weeks_in_order, steps_sql.WEEKS_IN_ORDER, ["store", "week_date"]),
        (steps.stores_in_order, steps_sql.STORES_IN_ORDER, ["store"]),
        (accounts.accounts_except_login, accounts_sql.ACCOUNTS_EXCEPT_LOGIN, ["login"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_sort_order_matches_reference_sql(spark, awkward_dir, query, statement, keys):
    actual = query(spark, awkward_dir).toArrow().select(keys)
    assert collect_rows(actual) == collect_rows(
        run_sql(awkward_dir, statement).select(keys)
    )


def test_pagination_returns_first_rows_of_larger_result(spark, medium_dir):
    page = collect_rows(sales.browse_weeks_sorted(spark, medium_dir))
    assert len(page) == 2000
    assert page == collect_rows(run_sql(medium_dir, sales_sql.BROWSE_WEEKS_SORTED))
