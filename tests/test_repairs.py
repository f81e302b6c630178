"""Test repair suggestions on rows with synthetic data quality errors."""

from random import Random

from tests.support import assert_rows_equal, make_dataframe, get_week_date
from tillbook.operators.repairs import suggest_date_repairs, find_misplaced_decimals
from tillbook.schemas import SALES

REPAIRABLE_FEB_5_DATES = [
    "5/2/2021",
    "05/02/21",
    "2021-02-05",
    " 05/02/2021",
    '"05/02/2021"',
    "05/02/2021 keyed in again,\nby hand",
    "06/02/2021",
    "02/02/2021",
    "8/2/21",
]
UNREPAIRABLE_DATES = [
    "",
    None,
    "-2018",
    "31/02/2021",
    "05/02/202",
    "05/02/20211",
    "31/12/9998",
    "soon",
]


def test_date_repairs_suggest_nearest_friday(spark):
    rows = [
        (1, dept, text, 2.0, None)
        for dept in (1, 2)
        for text in REPAIRABLE_FEB_5_DATES + UNREPAIRABLE_DATES
    ]
    rows += [(1, 1, "05/02/2021", 9.0, None), (1, 2, "12/02/2021", 9.0, None)]
    rows += [(None, 1, "5/2/2021", 9.0, None)]
    assert_rows_equal(
        suggest_date_repairs(make_dataframe(spark, SALES, rows * 2)),
        [
            (1, d, text, 2, 4.0, "05/02/2021", d == 2)
            for d in (1, 2)
            for text in REPAIRABLE_FEB_5_DATES
        ]
        + [
            (1, d, text, 2, 4.0, None, False)
            for d in (1, 2)
            for text in UNREPAIRABLE_DATES
        ],
    )


def test_misplaced_decimals_are_distinguished_from_other_outliers(spark):
    rng = Random(2)
    rows = [
        (1, 1, get_week_date(week), round(rng.uniform(450, 550), 2), None)
        for week in range(2000)
    ]
    outliers = {
        "ten times": 5123.4,
        "a hundredth": 4.99,
        "a good week": 1600.0,
        "returns": -5000.0,
    }
    rows += [(1, 1, label, amount, None) for label, amount in outliers.items()]
    short_history = [
        (1, 2, get_week_date(week), amount, None)
        for week, amount in enumerate([5.0, 5.0, 50.0])
    ]
    assert_rows_equal(
        find_misplaced_decimals(make_dataframe(spark, SALES, rows + short_history)),
        [
            (1, 1, "ten times", 5123.4, 1, 512.34),
            (1, 1, "a hundredth", 4.99, -2, 499.0),
        ],
    )
