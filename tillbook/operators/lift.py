"""Sales lift: the percentage by which mean sales in selected weeks exceed the overall weekly mean.

A lift table has one row per store (or store and department) and, for each sales *driver* (a factor,
``holiday`` or ``markdown``), these columns:

* ``<driver>_weeks``: the number of selected weeks. Lift is undefined if there are none.
* ``<driver>_chosen`` and ``<driver>_baseline``: mean sales in cents for selected and for all weeks.
* ``<driver>_lift``: the unrounded percentage; null if a mean is missing or the baseline is zero.

Both means are computed in one conditional aggregation, so sales are scanned once regardless of the
number of drivers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.numbers import (
    percent_change,
    cents_to_rounded_amount,
    round_percent,
    to_cents,
    weighted_mean,
)
from tillbook.operators.factors import has_markdown, count_pairs, unpivot_factors
from tillbook.operators.joins import join_lookup
from tillbook.operators.stores import store_types
from tillbook.operators.weeks import STORE, STORE_WEEK
from tillbook.schemas import MARKDOWNS

HOLIDAY = "holiday"
MARKDOWN = "markdown"


def _lift_columns(
    driver: str, week_count: Column, selected_mean: Column, baseline: Column
) -> list[Column]:
    return [
        week_count.alias(f"{driver}_weeks"),
        selected_mean.alias(f"{driver}_chosen"),
        baseline.alias(f"{driver}_baseline"),
        percent_change(selected_mean, baseline).alias(f"{driver}_lift"),
    ]


def _paired_lift(driver: str, weight_col: str) -> list[Column]:
    cents, weight = F.col("cents"), F.col(weight_col)
    baseline = weighted_mean(cents, F.col("pairs"))
    return _lift_columns(driver, F.sum(weight), weighted_mean(cents, weight), baseline)


def factor_lifts(
    weekly_totals: DataFrame,
    features: DataFrame,
    factors: Sequence[str],
    keys: Sequence[str] = STORE,
) -> DataFrame:
    """Compute the lift for weeks in which a factor exceeded the store's own mean.

    That mean covers all of the store's feature rows. The baseline covers only weeks with a matching
    feature row, including those with high or missing values. ``weekly_totals`` must be aggregated
    by ``keys``.
    """
    pair_counts = count_pairs(features, factors)
    if tuple(keys) == STORE:
        joined = weekly_totals.join(pair_counts, list(STORE_WEEK))
    else:
        joined = join_lookup(weekly_totals, pair_counts, STORE_WEEK, copies=1)
    agg_exprs = [
        column
        for factor in factors
        for column in _paired_lift(factor, f"{factor}_high")
    ]
    return joined.groupBy(*keys).agg(*agg_exprs)


def holiday_measures() -> list[Column]:
    """Return the aggregate expressions that compute the holiday lift columns from weekly totals."""
    week_count = F.count_if(F.col("holiday_rows") > 0)
    return _lift_columns(HOLIDAY, week_count, F.avg("holiday_cents"), F.avg("cents"))


def holiday_lifts(weekly_totals: DataFrame, keys: Sequence[str] = STORE) -> DataFrame:
    """Compute the lift of holiday weeks over all weeks, excluding null stores.

    The holiday flag is set per sales row: a week with mixed flags counts in full towards the
    baseline, but only its flagged rows count as holiday sales.
    """
    return weekly_totals.filter(known("store")).groupBy(*keys).agg(*holiday_measures())


def markdown_report(weekly_totals: DataFrame, features: DataFrame) -> DataFrame:
    """Return the promoted week count, markdown total and lift for each store with markdowns."""
    markdown_cents = sum(to_cents(F.greatest(name, F.lit(0.0))) for name in MARKDOWNS)
    markdown_stats = features.groupBy(*STORE_WEEK).agg(
        F.count("*").alias("pairs"),
        F.count_if(has_markdown()).alias("promoted"),
        F.sum(markdown_cents).alias("spent"),
    )
    return (
        weekly_totals.join(markdown_stats, list(STORE_WEEK))
        .groupBy("store")
        .agg(*_paired_lift(MARKDOWN, "promoted"), F.sum("spent").alias("spent"))
        .filter(F.col(f"{MARKDOWN}_weeks") > 0)
        .select(
            "store",
            F.col(f"{MARKDOWN}_weeks").alias("promoted_weeks"),
            cents_to_rounded_amount("spent").alias("markdown_total"),
            round_percent(f"{MARKDOWN}_lift").alias("percent_change"),
        )
    )


def lift_by_store(lifts: DataFrame, driver: str) -> DataFrame:
    """Return the rounded ``percent_change`` for each store with a selected week for ``driver``."""
    return lifts.filter(F.col(f"{driver}_weeks") > 0).select(
        "store", round_percent(f"{driver}_lift").alias("percent_change")
    )


def _lift_summary_columns(lift_col: str) -> list[Column]:
    return [
        round_percent(F.max(lift_col)).alias("max_change"),
        round_percent(F.min(lift_col)).alias("min_change"),
        round_percent(F.avg(lift_col)).alias("average_change"),
    ]


def lift_summary(lifts: DataFrame, driver: str) -> DataFrame:
    """Return one row with the max, min and mean lift. The mean is not weighted by store size."""
    return lifts.agg(*_lift_summary_columns(f"{driver}_lift"))


def lift_by_department(lifts: DataFrame, driver: str) -> DataFrame:
    """Summarize store-department lifts across stores for each department."""
    lift_col = f"{driver}_lift"
    valid_lifts = lifts.filter(known(lift_col))
    return valid_lifts.groupBy("dept").agg(
        F.count("*").alias("store_count"), *_lift_summary_columns(lift_col)
    )


def lift_by_store_type(
    lifts: DataFrame, stores: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Compute the mean lift per store type and factor. Stores not in ``stores`` get a null type."""
    return (
        lifts.join(store_types(stores), "store", "left")
        .select(
            "store_type",
            unpivot_factors(**{f: {"lift": F.col(f"{f}_lift")} for f in factors}),
        )
        .filter(known("lift"))
        .groupBy("store_type", "factor")
        .agg(
            F.count("*").alias("store_count"),
            round_percent(F.avg("lift")).alias("average_change"),
        )
    )
