"""Tests comparing column expressions with pure Python reference implementations."""

import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import INVALID_DATES, NON_FRIDAY_DATES
from tests.support import collect_rows
from tillbook.functions.dates import parse_week_date
from tillbook.functions.fields import (
    equals_ignore_case,
    parse_flag,
    parse_integer,
    parse_number,
)
from tillbook.functions.numbers import (
    percent_change,
    cents_to_rounded_amount,
    stable_mean,
    to_cents,
)
from tillbook.session import create_small_df

fast_hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(expression(F.col("value"))))]


def reference_parse_date(text):
    match = re.fullmatch("([0-9]{2})/([0-9]{2})/([0-9]{4})", text or "")
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def test_parse_week_date_accepts_only_valid_dates_in_exact_format(spark):
    texts = [
        *INVALID_DATES,
        *NON_FRIDAY_DATES,
        "08/01/2021\n",
        "01/01/0001",
        "31/12/9999",
        "29/02/1900",
    ]
    texts += [f"{day:02}/{month:02}/2024" for day in range(33) for month in range(14)]
    assert evaluate_expression(spark, parse_week_date, texts) == [
        reference_parse_date(text) for text in texts
    ]


def test_parse_week_date_matches_reference_on_one_or_two_typos(spark):
    typo_chars = " \t\n\0+-/.:TZ0é٣"
    single_edits = {
        "12/11/2021"[:i] + c + "12/11/2021"[i + 1 :]
        for i in range(11)
        for c in typo_chars
    }
    double_edits = {
        text[:i] + c + text[i + 1 :]
        for text in single_edits
        for i in range(10)
        for c in typo_chars
    }
    texts = sorted(single_edits | double_edits)
    assert evaluate_expression(spark, parse_week_date, texts) == [
        reference_parse_date(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            parse_integer,
            {"7": 7, "+7": 7, "-007": -7, "0" * 40 + "1": 1, str(-(2**63)): -(2**63)},
            ["", "+", "1.0", "1e3", " 1", "1\n", "٣", str(2**63), "1_000", None],
        ),
        (
            parse_number,
            {"1": 1.0, "-.5": -0.5, "5.": 5.0, "+1.5E-2": 0.015, "1e-999": 0.0},
            [
                "",
                ".",
                "1e",
                "1e999",
                "NaN",
                "Infinity",
                "1d",
                "0x1p3",
                "4 ",
                "$4",
                "1,0",
                None,
            ],
        ),
        (
            parse_flag,
            {"true": True, "TRUE": True, "fAlSe": False},
            [
                "",
                "yes",
                "t",
                "1",
                " true",
                "true\n",
                "fal\N{LATIN SMALL LETTER LONG S}e",
                None,
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, parse, good, bad):
    assert evaluate_expression(spark, parse, [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_equals_ignore_case_matches_any_case_without_trimming(spark):
    texts = [
        "adduser",
        "AddUser",
        " adduser",
        "adduser\n",
        "addu\N{LATIN SMALL LETTER LONG S}er",
    ]
    assert (
        evaluate_expression(
            spark, lambda col: equals_ignore_case(col, "ADDUSER"), texts
        )
        == [True] * 2 + [False] * 3
    )


@fast_hypothesis_settings
@given(st.lists(st.integers(-(10**9), 10**9), min_size=1, max_size=200))
def test_amount_rounding_matches_decimal_round_half_up(spark, thousandths):
    amounts = [
        Decimal(value) / 1000 for value in [*thousandths, 1005, -1005, 2675, 5, -4]
    ]
    rounded = evaluate_expression(
        spark,
        lambda col: cents_to_rounded_amount(to_cents(col)),
        map(float, amounts),
        "double",
    )
    assert rounded == [
        float(a.quantize(Decimal("0.01"), ROUND_HALF_UP)) for a in amounts
    ]
    assert math.copysign(1, rounded[-1]) == 1


@fast_hypothesis_settings
@given(st.lists(st.integers(-(10**9), 10**9), min_size=1, max_size=200))
def test_sums_and_means_are_exact_regardless_of_partitioning(spark, cents):
    amounts_df = create_small_df(
        spark, [(value / 100,) for value in cents], "value double"
    )
    agg_df = amounts_df.repartition(3).agg(
        F.sum(to_cents("value")), stable_mean("value")
    )
    assert collect_rows(agg_df) == [
        (sum(cents), float(Fraction(sum(cents), 100 * len(cents))))
    ]


def test_to_cents_preserves_fractional_cents_and_large_amounts(spark):
    amounts = [0.0001, 1 / 3, 1e25]
    assert evaluate_expression(spark, to_cents, amounts, "double") == [
        amount * 100 for amount in amounts
    ]


def test_percent_change_is_null_for_zero_baseline(spark):
    baselines = [2.0, -2.0, 0.0, None]
    changes = evaluate_expression(
        spark, lambda col: percent_change(F.lit(3.0), col), baselines, "double"
    )
    assert changes == [50.0, -250.0, None, None]
