"""External factors (temperature, fuel price, CPI, unemployment) and their joins to store sales.

A *pair* is a week total joined to one feature row on store and the ``week_date`` string.
A week with multiple feature rows produces multiple pairs, and a week with none produces no pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.numbers import (
    percent_change,
    cents_to_rounded_amount,
    round_percent,
    stable_mean,
    weighted_mean,
    round_cents,
)
from tillbook.operators.joins import join_lookup
from tillbook.operators.weeks import STORE_WEEK, store_history, with_real_date
from tillbook.schemas import MARKDOWNS

FACTORS = ("temperature", "fuel_price", "cpi", "unemployment")
REPORTED_FACTORS = ("fuel_price", "temperature", "unemployment")

_CORRELATION_DECIMALS = 6
_MIN_CORRELATION_PAIRS = 3


def has_markdown() -> Column:
    """Return whether a feature row has any positive markdown amount. Never null."""
    return F.greatest(*MARKDOWNS, F.lit(0.0)) > 0


def unpivot_factors(**columns: dict[str, Column]) -> Column:
    """Generate one row per keyword argument, with its name as ``factor`` and its named columns."""
    structs = [
        F.struct(
            F.lit(factor).alias("factor"),
            *[c.alias(name) for name, c in fields.items()],
        )
        for factor, fields in columns.items()
    ]
    return F.inline(F.array(*structs))


def factor_means(features: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute ``<factor>_mean`` per non-null store over all feature rows, with or without sales."""
    valid_features = features.filter(known("store"))
    return valid_features.groupBy("store").agg(
        *[stable_mean(f).alias(f"{f}_mean") for f in factors]
    )


def with_factor_means(features: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Join each reading to its store's ``<factor>_mean``, dropping rows with a null store."""
    readings = features.filter(known("store")).select(*STORE_WEEK, *factors)
    return join_lookup(readings, factor_means(features, factors), ["store"])


def is_high(factor: str) -> Column:
    """Return whether a reading is strictly above its store mean. Requires ``with_factor_means``."""
    return F.col(factor) > F.col(f"{factor}_mean")


def above_mean_readings(features: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return one row per feature row and factor whose value exceeds the store mean."""
    readings = unpivot_factors(
        **{
            f: {"factor_value": F.col(f), "store_mean": F.col(f"{f}_mean")}
            for f in factors
        }
    )
    return (
        with_factor_means(features, factors)
        .select(*STORE_WEEK, readings)
        .filter(F.col("factor_value") > F.col("store_mean"))
    )


def holiday_dates(features: DataFrame) -> DataFrame:
    """Return the ``real_date`` of each week flagged as a holiday by a majority of feature rows.

    A chain-wide calendar is robust to a single store's missing or incorrect flag.
    """
    holiday_shares = features.groupBy("week_date").agg(
        F.avg(F.col("is_holiday").cast("int")).alias("share")
    )
    return with_real_date(holiday_shares.filter(F.col("share") > 0.5)).select(
        "real_date"
    )


def count_pairs(features: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Count all ``pairs`` and above-mean pairs (``<factor>_high``) per store-week.

    Pre-aggregating keeps the join to week totals one-to-one, even with duplicate feature rows.
    """
    return (
        with_factor_means(features, factors)
        .groupBy(*STORE_WEEK)
        .agg(
            F.count("*").alias("pairs"),
            *[
                F.count_if(is_high(factor)).alias(f"{factor}_high")
                for factor in factors
            ],
        )
    )


def join_weeks_to_features(weeks: DataFrame, features: DataFrame) -> DataFrame:
    """Join each feature row to its week's ``cents``, returning one row per pair."""
    readings = features.filter(known(*STORE_WEEK))
    return join_lookup(
        readings, weeks.select(*STORE_WEEK, "cents"), STORE_WEEK, copies=1
    )


def format_pairs(
    weeks: DataFrame, features: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Format pairs for display, with rounded weekly sales alongside the factor readings."""
    pairs = join_weeks_to_features(weeks, features.select(*STORE_WEEK, *factors))
    return pairs.select(
        *STORE_WEEK, cents_to_rounded_amount().alias("weekly_sales"), *factors
    )


def correlations(
    weeks: DataFrame, features: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation between each store's week totals and each factor.

    The result is null if there are fewer than three pairs or either series is constant.
    """

    def build_correlation_aggs(factor: str) -> list[Column]:
        is_complete = known("cents", factor)
        x = F.when(is_complete, F.col(factor))
        y = F.when(is_complete, F.col("cents"))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        # Spark's corr raises on a constant series in ANSI mode, so the division is done here.
        correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        is_defined = (
            has_variance
            & (F.count(x) >= _MIN_CORRELATION_PAIRS)
            & ~F.isnan(correlation)
        )
        return [
            F.count(x).alias(f"{factor}_pairs"),
            F.when(is_defined, F.round(correlation, _CORRELATION_DECIMALS)).alias(
                factor
            ),
        ]

    pairs = join_weeks_to_features(
        weeks.withColumn("cents", round_cents(F.col("cents"))), features
    )
    by_store = pairs.groupBy("store").agg(
        *[column for f in factors for column in build_correlation_aggs(f)]
    )
    results = {
        f: {"pair_count": F.col(f"{f}_pairs"), "correlation": F.col(f)} for f in factors
    }
    return by_store.select("store", unpivot_factors(**results))


def relative_sales_by_band(
    weeks: DataFrame, features: DataFrame, factor: str, band_width: float
) -> DataFrame:
    """Compare weekly sales in each band of a factor with the store's own weekly mean.

    Normalizing by the store mean gives large and small stores equal weight. Stores with a
    non-positive mean are excluded, because the ratio is not meaningful for them.
    """
    scaled = F.col(factor) / band_width
    # Compute floor(scaled) as a double; Spark's floor would clamp it to 64 bits.
    band_start = (
        F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")
    ) * band_width
    readings = features.groupBy(*STORE_WEEK, band_start.alias("band_from")).agg(
        F.count("*").alias("pairs")
    )
    cents, pairs = F.col("cents"), F.col("pairs")
    store_bands = (
        join_weeks_to_features(weeks.filter(cents.isNotNull()), readings)
        .groupBy("store", "band_from")
        .agg(F.sum(pairs).alias("pairs"), F.sum(cents * pairs).alias("cents"))
    )
    store_means = (
        store_bands.groupBy("store")
        .agg((F.sum(cents) / F.sum(pairs)).alias("store_mean"))
        .filter(F.col("store_mean") > 0)
    )
    mean_index = weighted_mean(F.try_divide(cents, pairs * F.col("store_mean")), pairs)
    # Filter out the null band by its count after the final aggregation. This keeps both uses of
    # store_bands identical in the query plan, so Spark computes it once.
    return (
        join_lookup(store_bands, store_means, ["store"], copies=1)
        .groupBy("band_from")
        .agg(
            F.sum(pairs).alias("week_count"),
            F.count("band_from").alias("store_count"),
            round_percent(percent_change(mean_index, F.lit(1.0))).alias(
                "percent_change"
            ),
        )
        .filter(F.col("store_count") > 0)
    )


def forward_fill(features: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return one row per store and valid date, forward-filling missing readings.

    Multiple readings for a date are averaged. ``carried_count`` is the number of factors that
    were filled from an earlier date.
    """
    by_week = features.filter(known("store")).groupBy(*STORE_WEEK)
    weekly_means = with_real_date(
        by_week.agg(*[stable_mean(factor).alias(factor) for factor in factors])
    )
    filled = {f: F.last(f, ignorenulls=True).over(store_history()) for f in factors}
    fill_count = sum(
        (F.col(f).isNull() & filled[f].isNotNull()).cast("int") for f in factors
    )
    return weekly_means.select(
        "store",
        "real_date",
        *[value.alias(factor) for factor, value in filled.items()],
        fill_count.alias("carried_count"),
    )
