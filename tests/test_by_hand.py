"""Tests for trends, audits, report steps and curated tables against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_rows_equal,
    make_feature_row,
    make_line_rows,
    get_week_date,
    write_dataset,
)
from tillbook.jobs.curate import QUARANTINED_SALES, read_sales_as_of
from tillbook.plans import audits, changes, sales, steps
from tillbook.sources.warehouse import Warehouse

JAN_8, JAN_14, JAN_15, FEB_5 = (
    date(2021, *month_day) for month_day in [(1, 8), (1, 14), (1, 15), (2, 5)]
)
NEXT_YEAR = date(2022, 1, 7)
MONDAY = datetime(2021, 3, 1, 9)
TUESDAY = datetime(2021, 3, 2, 9)

# Store 1 has sales of 100, an off-cycle 5 on a Thursday, 120 and, after a gap, 90. Store 2 has 40,
# then 50 a year later, and 30 with an invalid date. The invalid rows and lines are synthetic.
SALES = [
    (1, 1, get_week_date(0), 50.0, False),
    (1, 1, get_week_date(0), 50.0, False),
    (1, 1, "14/01/2021", 5.0, False),
    (1, 1, get_week_date(1), 130.0, True),
    (1, 1, get_week_date(1), -10.0, None),
    (1, 1, get_week_date(4), 90.0, False),
    (2, 1, get_week_date(0), 40.0, False),
    (2, 1, get_week_date(52), 50.0, False),
    (2, None, "soon", 30.0, False),
]
FEATURES = [
    make_feature_row(1, get_week_date(0), fuel_price=2.0),
    make_feature_row(1, get_week_date(1), fuel_price=4.0),
    make_feature_row(1, get_week_date(1), fuel_price=4.0),
    make_feature_row(1, get_week_date(2), fuel_price=2.0),
]
CORRECTIONS = [
    (8, TUESDAY, 1, 1, get_week_date(0), 70.0, False, True),
    (7, MONDAY, 1, 1, get_week_date(0), 60.0, False, False),
    (7, MONDAY, 1, 1, get_week_date(0), 60.0, False, False),
    (9, MONDAY, 3, 1, get_week_date(0), 1.0, False, False),
    (6, MONDAY, 2, None, "soon", 2.0, False, False),
]
LINES = make_line_rows(
    "",
    "1,1",
    f"1,1,{get_week_date(0)},5,true,extra",
    "1,1,soon,5,true",
    f"x,1,{get_week_date(0)},,",
)

EXPECTED = {
    steps.week_on_week_change: [
        (1, JAN_8, 100.0, None),
        (1, JAN_14, 5.0, None),
        (1, JAN_15, 120.0, 20.0),
        (1, FEB_5, 90.0, None),
        (2, JAN_8, 40.0, None),
        (2, NEXT_YEAR, 50.0, None),
    ],
    steps.past_forecasts: [
        (1, JAN_8, 100.0, None),
        (1, JAN_14, 5.0, -90.0),
        (1, JAN_15, 120.0, 235.0),
        (1, FEB_5, 90.0, 60.0),
        (2, JAN_8, 40.0, None),
        (2, NEXT_YEAR, 50.0, 60.0),
    ],
    steps.best_worst_month: [(2, 90.0, 1, 63.0)],
    steps.mean_weekly_sales: [(1, 4, 78.75), (2, 3, 40.0)],
    steps.average_sales_range: [(78.75, 40.0)],
    steps.extreme_stores: [(1, 78.75, True, False), (2, 40.0, False, True)],
    steps.mean_postings: [(1, 1, 52.5), (2, 1, 45.0), (2, None, 30.0)],
    steps.above_average_weeks: [
        (1, get_week_date(0), JAN_8, 100.0),
        (1, get_week_date(1), JAN_15, 120.0),
        (1, get_week_date(4), FEB_5, 90.0),
        (2, get_week_date(52), NEXT_YEAR, 50.0),
    ],
    steps.fuel_lift_means: [(1, 113.33, 120.0)],
    steps.holiday_lift_means: [(1, 78.75, 130.0)],
    steps.last_two_weeks: [
        (1, JAN_15, 120.0, FEB_5, 90.0, 21),
        (2, JAN_8, 40.0, NEXT_YEAR, 50.0, 364),
    ],
    sales.chain_weekly_trend: [
        (JAN_8, 2, 140.0, None, None),
        (JAN_14, 1, 5.0, None, None),
        (JAN_15, 1, 120.0, -14.285714, 100.0),
        (FEB_5, 1, 90.0, None, None),
        (NEXT_YEAR, 1, 50.0, None, None),
    ],
    sales.same_store_growth: [(NEXT_YEAR, 1, 50.0, 40.0, 25.0)],
    sales.store_moving_average: [
        (1, JAN_8, 100.0, 100.0, 100.0, 100.0),
        (1, JAN_14, 5.0, 52.5, 52.5, 105.0),
        (1, JAN_15, 120.0, 75.0, 75.0, 225.0),
        (1, FEB_5, 90.0, 215 / 3, 78.75, 315.0),
        (2, JAN_8, 40.0, 40.0, 40.0, 40.0),
        (2, NEXT_YEAR, 50.0, 50.0, 50.0, 50.0),
    ],
    audits.missing_week_gaps: [
        (1, date(2021, 1, 22), date(2021, 1, 29), 2),
        (2, JAN_15, date(2021, 12, 31), 51),
    ],
    audits.audit_sales_quality: [
        *[("null_store", 0), ("null_dept", 1), ("null_amount", 0), ("null_flag", 1)],
        *[
            ("negative_amount", 1),
            ("bad_date", 1),
            ("not_friday", 1),
            ("unlisted_store", 3),
        ],
        *[("repeated_row", 1), ("repeated_key", 2)],
    ],
    audits.audit_store_weeks: [(1, 4, 2, 1, 1, 0, 1), (2, 3, 3, 0, 0, 0, 0)],
    audits.audit_sales_files: [("delivery.csv", 5, 1, 1, 1, 1, 1)],
    changes.clean_sales_table: [
        (1, 1, JAN_8, 50.0, False, 1, 1),
        (1, 1, JAN_14, 5.0, False, 1, 0),
        (1, 1, JAN_15, 120.0, True, 2, 0),
        (1, 1, FEB_5, 90.0, False, 1, 0),
        (2, 1, JAN_8, 40.0, False, 1, 0),
        (2, 1, NEXT_YEAR, 50.0, False, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("by_hand"),
        dept_sales=SALES,
        store_features=FEATURES,
        stores=[(1, "A", 10)],
        sales_corrections=CORRECTIONS,
        sales_file_lines=LINES,
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_results(spark, data_dir, query):
    assert_rows_equal(query(spark, data_dir), EXPECTED[query])


def test_invalid_rows_are_quarantined_unchanged(spark, data_dir, tmp_path):
    changes.clean_sales_table(spark, data_dir, at=str(tmp_path))
    quarantined_df = Warehouse(spark, str(tmp_path)).read(QUARANTINED_SALES)
    assert_rows_equal(quarantined_df, [(*SALES[-1], "dept is missing")])


def test_sales_history_supports_point_in_time_reads(spark, data_dir, tmp_path):
    changes.sales_version_history(spark, data_dir, at=str(tmp_path))
    for as_of, expected in {
        datetime(2021, 2, 1): [(1, 0, 100.0), (2, 0, 40.0)],
        MONDAY: [(1, 1, 60.0), (2, 0, 40.0), (3, 1, 1.0)],
        TUESDAY: [(2, 0, 40.0), (3, 1, 1.0)],
    }.items():
        snapshot_df = read_sales_as_of(Warehouse(spark, str(tmp_path)), as_of)
        first_week_df = snapshot_df.filter(snapshot_df.week_date == get_week_date(0))
        assert_rows_equal(
            first_week_df.select("store", "version", "weekly_sales"), expected
        )
