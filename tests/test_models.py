"""Test the models against brute-force reference implementations and holdout data."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations, product
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    FIRST_FRIDAY,
    assert_rows_equal,
    make_feature_row,
    make_dataframe,
    get_week_date,
    collect_rows,
    run_sql,
)
from tillbook.models import dept_season, next_week
from tillbook.models.regression import TERMS, fit_factor_effects
from tillbook.models.segments import segment_stores
from tillbook.models.significance import sample_block_counts, lift_significance
from tillbook.operators.weeks import dated_totals, week_totals
from tillbook.plans import factors, forecasts, inputs
from tillbook.plans import sales as sales_plans
from tillbook.plans.inputs_sql import (
    DATED_WEEKLY_TOTALS,
    HAS_MARKDOWN,
    SALES_WITH_FEATURES,
    WEEKLY_TOTALS,
    flag_above_mean,
    round_half_up,
    weeks,
)
from tillbook.schemas import FEATURES, SALES

REGRESSION_ROWS_SQL = f"""
SELECT store, ln({round_half_up("total")}), fuel_price, temperature, unemployment,
       coalesce(is_holiday, false), {HAS_MARKDOWN}
FROM {SALES_WITH_FEATURES} WHERE round(total, 2) > 0 AND fuel_price + temperature + unemployment IS NOT NULL"""

FUEL_PAIRS_SQL = f"""
SELECT store, list(CAST(total AS DOUBLE)), list(coalesce(is_high, false))
FROM {WEEKLY_TOTALS} JOIN {flag_above_mean("fuel_price")} USING (store, week_date)
WHERE total IS NOT NULL GROUP BY store HAVING count_if(is_high) BETWEEN 1 AND count(*) - 1"""

QUARTER_MEANS_SQL = f"""
SELECT store, list(mean ORDER BY quarter)
FROM (SELECT store, quarter(real_date) AS quarter, avg(total) AS mean
      FROM {DATED_WEEKLY_TOTALS} GROUP BY ALL)
GROUP BY store HAVING count_if(mean > 0) = 4"""

HOLDOUT_WEEKS_SQL = f"""
WITH w AS {DATED_WEEKLY_TOTALS}
SELECT w.store, w.real_date, {round_half_up("w.total")}, {round_half_up("2 * a.total - b.total")}
FROM w JOIN w a ON a.store = w.store AND a.real_date = w.real_date - 7
       JOIN w b ON b.store = w.store AND b.real_date = w.real_date - 14
WHERE (SELECT max(real_date) FROM w) - w.real_date < 56"""

HOLDOUT_QUARTER_SQL = f"""
WITH w AS (
    SELECT *, max(real_date) OVER () - real_date < 91 AS held_out FROM {weeks("store, dept")}
    WHERE COLUMNS(*) IS NOT NULL)
SELECT store, dept, real_date, {round_half_up("total")}, baseline
FROM w JOIN (SELECT store, dept, avg(total) AS baseline FROM w WHERE NOT held_out GROUP BY ALL)
       USING (store, dept)
WHERE held_out"""


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_regression_matches_ols_with_store_fixed_effects(spark, data_dir):
    rows = collect_rows(run_sql(data_dir, REGRESSION_ROWS_SQL))
    stores = sorted({row[0] for row in rows})
    design = np.array(
        [[*row[2:], *(row[0] == store for store in stores)] for row in rows], float
    )
    coefficients = np.linalg.lstsq(design, [row[1] for row in rows])[0]
    expected = [
        (term, float(value), len(rows)) for term, value in zip(TERMS, coefficients)
    ]
    assert_rows_equal(factors.factor_regression(spark, data_dir), expected)


@pytest.mark.parametrize("unemployment", ["fuel_price * 3 + 0.1", "0.7D + store % 5"])
def test_regression_returns_null_for_collinear_terms(spark, small_dir, unemployment):
    features = inputs.features(spark, small_dir).withColumn(
        "unemployment", F.expr(unemployment)
    )
    effects = collect_rows(
        fit_factor_effects(
            inputs.get_store_weekly_totals(spark, small_dir), features.repartition(5)
        )
    )
    assert [(value, count > 0) for _, value, count in effects] == [(None, True)] * len(
        TERMS
    )


def permutation_p_value(totals, is_high):
    totals, size = np.array(totals), sum(is_high)
    if comb(len(totals), size) <= 20_000:
        means = np.array(list(combinations(totals, size))).mean(axis=1)
    else:
        shuffled = np.random.default_rng(0).permuted(
            np.tile(totals, (20_000, 1)), axis=1
        )
        means = shuffled[:, :size].mean(axis=1)
    observed = abs(totals[is_high].mean() - totals.mean())
    return np.mean(abs(means - totals.mean()) >= observed - 0.001)


def assert_p_values_match(estimates, stores):
    expected = {
        (s, len(t), sum(high)): permutation_p_value(t, high) for s, t, high in stores
    }
    estimated = {row[:3]: row[3] for row in collect_rows(estimates)}
    assert estimated.keys() == expected.keys()
    errors = [abs(estimated[key] - expected[key]) for key in expected]
    assert max(errors) < 0.06 and np.mean(errors) < 0.02


@pytest.mark.parametrize("block_pairs", [512, 16])
def test_p_values_match_reference_permutation_test(spark, data_dir, block_pairs):
    tables = inputs.get_store_weekly_totals(spark, data_dir), inputs.features(
        spark, data_dir
    )
    estimates = lift_significance(*tables, "fuel_price", block_pairs=block_pairs)
    assert_p_values_match(estimates, collect_rows(run_sql(data_dir, FUEL_PAIRS_SQL)))


def test_p_values_are_accurate_and_deterministic_for_small_tied_and_skewed_samples(
    spark,
):
    rng = np.random.default_rng(3)
    stores = [
        (1, [1.0, 2.0], [True, False]),
        (2, [1.0, 2.0, 9.0], [False, False, True]),
        (3, [5.0] * 6, [True, False] * 3),
        (4, [10.0] * 8 + [20.0] * 8, [True] * 5 + [False] * 8 + [True] * 3),
        (5, [1e6, *rng.uniform(90, 110, 599).round(2)], [True] * 400 + [False] * 200),
    ]
    # Bimodal sales with very few high-price weeks, where a normal approximation fails.
    for n_pairs, n_high in product((520, 2000), (1, 2)):
        amounts = np.where(np.arange(n_pairs) % 2, 1000, 3000) + rng.uniform(
            0, 50, n_pairs
        ).round(2)
        stores.append(
            (n_pairs + n_high, amounts, [True] * n_high + [False] * (n_pairs - n_high))
        )
    sales, features = [], []
    for store, totals, flags in stores:
        for week, (total, is_high) in enumerate(zip(totals, flags, strict=True)):
            sales.append((store, 1, get_week_date(week), float(total), False))
            features.append(
                make_feature_row(store, get_week_date(week), fuel_price=2.0 + is_high)
            )
    totals = week_totals(make_dataframe(spark, SALES, sales))
    features_df = make_dataframe(spark, FEATURES, features)
    estimates = collect_rows(lift_significance(totals, features_df, "fuel_price"))
    assert_p_values_match(estimates, stores)
    assert_rows_equal(
        lift_significance(totals, features_df.repartition(3), "fuel_price"), estimates
    )


@pytest.mark.parametrize("pairs", [23, 10**6, 10**11])
def test_block_counts_are_hypergeometric_at_any_scale(pairs):
    n_high, block_size = pairs // 3, pairs // 5 + 1
    counts = np.array(
        [
            sample_block_counts(block, pairs, n_high, block_size, 4000)
            for block in range(5)
        ]
    )
    assert (counts.sum(axis=0) == n_high).all() and counts.max() <= block_size
    fraction = block_size / pairs
    expected_std = (
        n_high * fraction * (1 - fraction) * (pairs - n_high) / (pairs - 1)
    ) ** 0.5
    assert counts[:4].mean(axis=1) == pytest.approx(
        n_high * fraction, abs=0.06 * expected_std
    )
    assert counts[:4].std(axis=1) == pytest.approx(expected_std, rel=0.05)


def compute_clustering_costs(shares, assignments):
    costs = (shares**2).sum()
    for segment in range(4):
        members = assignments == segment
        costs = costs - ((members @ shares) ** 2).sum(axis=-1) / members.sum(
            axis=-1
        ).clip(1)
    return costs


def test_segmentation_cost_is_near_optimal(spark, data_dir):
    segments = collect_rows(sales_plans.store_segments(spark, data_dir))
    profiles = collect_rows(run_sql(data_dir, QUARTER_MEANS_SQL))
    expected = [
        (store, *(mean / sum(means) for mean in means)) for store, means in profiles
    ]
    assert_rows_equal([row[:5] for row in segments], expected)
    shares = np.array([row[1:5] for row in segments])
    labels = np.array([row[5] for row in segments])
    all_assignments = np.array(
        [(0, *rest) for rest in product(range(4), repeat=len(shares) - 1)]
    )
    assert set(labels) == {0, 1, 2, 3}
    assert (
        compute_clustering_costs(shares, labels)
        <= 1.5 * compute_clustering_costs(shares, all_assignments).min()
    )


def test_segments_do_not_depend_on_partitioning(spark, medium_dir):
    totals_df = inputs.get_dated_weekly_totals(spark, medium_dir)
    assert_rows_equal(
        segment_stores(totals_df.repartition(5)), segment_stores(totals_df)
    )


@pytest.mark.parametrize("peaks", [[2.0], [2.0, 3.0], [2.0, 2.01, 2.02, 900.0]])
def test_up_to_four_distinct_profiles_get_separate_segments(spark, peaks):
    stores = list(enumerate([peaks[0]] * 40 + peaks))
    sales = [
        (store, 1, get_week_date(week), peak if week == 0 else 1.0, False)
        for store, peak in stores
        for week in (0, 13, 26, 39)
    ]
    peaks_by_segment = defaultdict(set)
    for store, *_, segment in collect_rows(
        segment_stores(dated_totals(make_dataframe(spark, SALES, sales)))
    ):
        peaks_by_segment[segment].add(stores[store][1])
    assert sorted(map(list, peaks_by_segment.values())) == [[peak] for peak in peaks]


def compute_relative_mae(rows):
    actual, baseline, predicted = np.array([row[-3:] for row in rows]).T
    return abs(predicted - actual).mean() / abs(baseline - actual).mean()


@pytest.mark.parametrize(
    ("query", "statement", "most_error"),
    [
        (forecasts.learned_next_week_forecast, HOLDOUT_WEEKS_SQL, 0.7),
        (forecasts.learned_dept_season_forecast, HOLDOUT_QUARTER_SQL, 0.9),
    ],
    ids=["next week", "quarter"],
)
@pytest.mark.parametrize("data", ["awkward_dir", "small_dir", "medium_dir"])
def test_ml_forecast_covers_holdout_weeks_and_beats_baseline(
    request, spark, data, query, statement, most_error
):
    data_dir = request.getfixturevalue(data)
    rows = collect_rows(query(spark, data_dir))
    assert_rows_equal([row[:-1] for row in rows], run_sql(data_dir, statement))
    assert rows and np.isfinite([row[-1] for row in rows]).all()
    # The edge-case dataset has random amounts, so there is no signal to learn.
    if data != "awkward_dir":
        assert compute_relative_mae(rows) <= most_error


parametrize_ml_forecasts = pytest.mark.parametrize(
    "forecast",
    [
        lambda sales, features: next_week.holdout_forecasts(
            dated_totals(sales), features
        ),
        dept_season.holdout_forecasts,
    ],
    ids=["next week", "quarter"],
)


@parametrize_ml_forecasts
def test_forecast_learns_synthetic_seasonality_and_holidays_despite_dirty_data(
    spark, forecast
):
    rng = np.random.default_rng(4)
    holidays = range(6, 130, 13)

    def simulate_sales(store, week):
        seasonality = 1 + 0.3 * np.sin(2 * np.pi * week / 52 + store)
        return round(
            store
            * seasonality
            * (1400 if week in holidays else 1000)
            * rng.normal(1, 0.02)
        )

    sales = [
        (store, dept, get_week_date(week), float(simulate_sales(store, week)), None)
        for store, dept, week in product(range(1, 7), (1, 2), range(130))
    ]
    sales += [
        (1, 1, get_week_date(9), 1e4, None),
        (2, 1, "09/01/2021", 3.0, None),
        (None,) * 5,
    ]
    sales += [(3, 2, "soon", 1e9, None), (4, 2, get_week_date(70), None, None)]
    features = [
        make_feature_row(1, get_week_date(week), is_holiday=week in holidays)
        for week in range(130)
    ]
    features += [*features[:9], make_feature_row(None, None)]
    rows = collect_rows(
        forecast(
            make_dataframe(spark, SALES, sales),
            make_dataframe(spark, FEATURES, features),
        )
    )
    assert compute_relative_mae(rows) < 0.4


@parametrize_ml_forecasts
def test_forecast_has_no_target_leakage(spark, small_dir, forecast):
    sales = inputs.sales(spark, small_dir)
    features = inputs.features(spark, small_dir)
    original_df = forecast(sales, features)
    (target_date,) = original_df.agg(F.mode("real_date")).first()
    factor = F.when(F.col("week_date") == f"{target_date:%d/%m/%Y}", 7).otherwise(1)
    perturbed_df = forecast(
        sales.withColumn("weekly_sales", F.col("weekly_sales") * factor), features
    )
    before, after = (
        df.filter(F.col("real_date") == target_date)
        for df in (original_df, perturbed_df)
    )
    assert_rows_equal(after.drop("actual_sales"), before.drop("actual_sales"))


def test_upcoming_forecast_accounts_for_scheduled_holiday(spark):
    holidays = {*range(3, 60, 9), 60}
    sales = [
        (
            store,
            1,
            get_week_date(week),
            store * (150.0 if week in holidays else 100.0),
            False,
        )
        for store, last_week in [(1, 59), (2, 59), (3, 54)]
        for week in range(last_week + 1)
    ]
    sales += [
        (4, 1, get_week_date(0), -5.0, None),
        (4, 1, "09/01/2021", 1.0, None),
        (5, 1, "", 1.0, None),
    ]
    features = [
        make_feature_row(1, get_week_date(week), is_holiday=week in holidays)
        for week in range(61)
    ]
    totals_df = dated_totals(make_dataframe(spark, SALES, sales))
    forecast_df = next_week.upcoming_forecasts(
        totals_df, make_dataframe(spark, FEATURES, features * 2)
    )
    assert sorted(collect_rows(forecast_df)) == [
        (store, FIRST_FRIDAY + timedelta(weeks=week), pytest.approx(amount, rel=0.05))
        for store, week, amount in [
            (1, 60, 150),
            (2, 60, 300),
            (3, 55, 300),
            (4, 1, -5),
        ]
    ]
