"""Rule-based forecasts. Models trained on chain-wide data are in ``tillbook.models``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.dates import DAYS_PER_WEEK
from tillbook.functions.numbers import (
    extrapolate,
    cents_to_rounded_amount,
    cents_to_amount,
)
from tillbook.operators.weeks import STORE, latest_weeks, store_history


def last_two_weeks(weeks: DataFrame, keys: Sequence[str] = STORE) -> DataFrame:
    """Pivot the latest two weeks' dates and cents into one row per non-null key that has both."""

    def get_week_value(seqnum: int, column: str) -> Column:
        return F.max(F.when(F.col("seqnum") == seqnum, F.col(column)))

    return (
        latest_weeks(weeks.filter(known(*keys)), 2, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("week_count"),
            get_week_value(2, "cents").alias("last_cents"),
            get_week_value(2, "real_date").alias("last_week"),
            get_week_value(1, "cents").alias("this_cents"),
            get_week_value(1, "real_date").alias("this_week"),
        )
        .filter(F.col("week_count") == 2)
        .drop("week_count")
    )


def next_week(weeks: DataFrame, keys: Sequence[str] = STORE) -> DataFrame:
    """Forecast next week's sales by extrapolating the change between the latest two weeks.

    The change is not scaled for gaps between the two weeks, and the forecast may be negative.
    """
    forecast = extrapolate(F.col("this_cents"), F.col("last_cents"))
    return last_two_weeks(weeks, keys).select(
        *keys,
        cents_to_rounded_amount("last_cents").alias("last_week_sales"),
        "last_week",
        cents_to_rounded_amount("this_cents").alias("this_week_sales"),
        "this_week",
        cents_to_rounded_amount(forecast).alias("next_week_sales"),
    )


def backtest(dated_weeks: DataFrame) -> DataFrame:
    """Compute per-store historical errors for ``next_week`` and a naive previous-week baseline."""
    actual = F.col("cents")
    lag_1, lag_2 = (F.lag(actual, offset).over(store_history()) for offset in (1, 2))
    errors = dated_weeks.select(
        "store",
        (extrapolate(lag_1, lag_2) - actual).alias("error"),
        (lag_1 - actual).alias("naive_error"),
    )
    error = F.col("error")
    return (
        errors.filter(error.isNotNull())
        .groupBy("store")
        .agg(
            F.count("*").alias("tested_weeks"),
            cents_to_amount(F.avg(F.abs(error))).alias("mean_abs_error"),
            cents_to_amount(F.sqrt(F.avg(error * error))).alias(
                "root_mean_square_error"
            ),
            cents_to_amount(F.avg(F.abs("naive_error"))).alias("naive_abs_error"),
        )
    )


def linear_trend(dated_weeks: DataFrame) -> DataFrame:
    """Fit a least-squares line to each store's history and forecast one week ahead."""
    epoch_day = F.unix_date("real_date")
    trends = dated_weeks.groupBy("store").agg(
        F.count("*").alias("week_count"),
        F.regr_slope(F.col("cents"), epoch_day).alias("daily_slope"),
        F.avg(epoch_day).alias("mean_day"),
        F.avg("cents").alias("mean_cents"),
        F.date_add(F.max("real_date"), DAYS_PER_WEEK).alias("next_week"),
    )
    slope = F.col("daily_slope")
    days_from_mean = F.unix_date("next_week") - F.col("mean_day")
    return trends.filter(F.col("week_count") >= 2).select(
        "store",
        "week_count",
        cents_to_amount(slope * DAYS_PER_WEEK).alias("weekly_slope"),
        "next_week",
        cents_to_amount(F.col("mean_cents") + slope * days_from_mean).alias(
            "next_week_sales"
        ),
    )


def holt_trend(
    dated_weeks: DataFrame,
    weeks_ahead: int = 4,
    level_weight: float = 0.5,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Forecast ``weeks_ahead`` weeks per store using Holt's linear exponential smoothing.

    The weights are the smoothing factors for the level and the trend. The recurrence is
    sequential, so it is computed as a fold over each store's date-sorted array of totals.
    """

    def build_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def update_state(state: Column, cents: Column) -> Column:
        level = level_weight * cents + (1 - level_weight) * (state.level + state.trend)
        return build_state(
            level,
            trend_weight * (level - state.level) + (1 - trend_weight) * state.trend,
        )

    histories = dated_weeks.groupBy("store").agg(
        F.sort_array(F.collect_list(F.struct("real_date", "cents"))).cents.alias(
            "totals"
        ),
        F.max("real_date").alias("latest"),
    )
    first = F.get("totals", 0)
    second = F.get("totals", 1)
    remaining = F.slice("totals", 3, F.size("totals"))
    horizon = F.col("weeks_ahead")
    return (
        histories.filter(F.size("totals") >= 2)
        .withColumn(
            "fit",
            F.aggregate(remaining, build_state(second, second - first), update_state),
        )
        .withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))))
        .select(
            "store",
            horizon,
            F.date_add("latest", horizon * DAYS_PER_WEEK).alias("forecast_date"),
            cents_to_amount(F.col("fit.level") + horizon * F.col("fit.trend")).alias(
                "forecast_sales"
            ),
        )
    )
