"""Next-week sales forecasts trained on the pooled history of all stores.

The model predicts weekly sales as a multiple of the store's recent level, so one regression covers
stores of every size. Features come from past sales and the holiday and markdown schedule, never
from the target week's own sales.
"""

from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.dates import DAYS_PER_WEEK, is_friday
from tillbook.functions.numbers import clip, extrapolate, cents_to_rounded_amount
from tillbook.operators.factors import has_markdown, holiday_dates
from tillbook.operators.weeks import STORE_WEEK, with_real_date
from tillbook.sources.scratch import materialize

# The first four are relative to the sales level at the time; the rest are flags and their means.
FEATURE_COLUMNS = (
    "last_week",
    "week_before",
    "last_quarter",
    "year_ago",
    "holiday",
    "recent_holidays",
    "markdown",
    "recent_markdowns",
)

_LEVEL_WEEKS = 6
# Clip ratios so that a misplaced decimal point cannot distort the fit or a forecast.
_RATIO_RANGE = (0.5, 2.0)
_RIDGE_PENALTY = 1e-4
# Round the weights so forecasts do not depend on the order in which Spark adds partial sums.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class NextWeekModel:
    """Linear model of relative deviation from the recent level. Predicts the level if untrained."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, examples_df: DataFrame) -> "NextWeekModel":
        """Fit a ridge regression on ``build_weekly_examples`` rows using the normal equations."""
        training_df = examples_df.select(
            array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features"),
            _relative_deviation(F.col("cents"), F.col("level")).alias("label"),
        ).filter(known("label"))
        if training_df.isEmpty():
            return cls()
        ridge = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, standardization=False
        )
        model = ridge.fit(training_df)
        weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        return cls(
            round(model.intercept, _WEIGHT_DECIMALS),
            dict(zip(FEATURE_COLUMNS, weights)),
        )

    def predicted_cents(self) -> Column:
        """Return the forecast in cents for each ``build_weekly_examples`` row."""
        ratio = sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(1 + self.intercept),
        )
        return F.col("level") * clip(ratio, *_RATIO_RANGE)


def _relative_deviation(value: Column, level: Column) -> Column:
    return F.when(level > 0, clip(F.try_divide(value, level), *_RATIO_RANGE) - 1)


def _with_holiday_and_markdown_flags(
    totals_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Add 0/1 ``holiday`` and ``markdown`` flags without dropping or duplicating rows."""
    markdown_weeks_df = (
        features_df.filter(has_markdown()).select(*STORE_WEEK).distinct()
    )
    markdowns_df = with_real_date(markdown_weeks_df).select(
        "store", "real_date", F.lit(1.0).alias("markdown")
    )
    # Safe to broadcast: at most one row per calendar date.
    holidays_df = F.broadcast(
        holiday_dates(features_df).withColumn("holiday", F.lit(1.0))
    )
    return (
        totals_df.join(markdowns_df, ["store", "real_date"], "left")
        .join(holidays_df, "real_date", "left")
        .fillna(0.0, ["holiday", "markdown"])
    )


def build_weekly_examples(totals_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Compute recent ``level``, ``FEATURE_COLUMNS`` and two-week ``rule_cents`` per store-week.

    Windows are also partitioned by weekday, so totals whose date was mistyped by a day do not
    affect a store's level.
    """
    history_window = Window.partitionBy("store", "weekday").orderBy("day")

    def over_past_weeks(agg_expr: Column, max_lag: int, min_lag: int) -> Column:
        return agg_expr.over(
            history_window.rangeBetween(
                -max_lag * DAYS_PER_WEEK, -min_lag * DAYS_PER_WEEK
            )
        )

    def over_recent_weeks(agg_expr: Column) -> Column:
        return over_past_weeks(agg_expr, _LEVEL_WEEKS, 1)

    cents = F.col("cents")
    level = F.col("level")
    mean = F.avg("cents")
    count = over_recent_weeks(F.count(cents))
    total = over_recent_weeks(F.sum(cents))
    trimmed_mean = F.try_divide(
        total - over_recent_weeks(F.max(cents)) - over_recent_weeks(F.min(cents)),
        count - 2,
    )
    lag_features = {
        "level": F.when(count > 2, trimmed_mean).otherwise(F.try_divide(total, count)),
        "last_week": over_past_weeks(mean, 1, 1),
        "week_before": over_past_weeks(mean, 2, 2),
        "last_quarter": over_past_weeks(mean, 13, 1),
        "year_ago": over_past_weeks(mean, 54, 50),
        "year_ago_level": over_past_weeks(mean, 52 + _LEVEL_WEEKS, 53),
        "recent_holidays": over_recent_weeks(F.avg("holiday")),
        "recent_markdowns": over_recent_weeks(F.avg("markdown")),
    }
    derived_columns = {
        "rule_cents": extrapolate(F.col("last_week"), F.col("week_before")),
        **{
            name: _relative_deviation(F.col(name), level)
            for name in ("last_week", "week_before", "last_quarter")
        },
        "year_ago": _relative_deviation(F.col("year_ago"), F.col("year_ago_level")),
    }
    return (
        _with_holiday_and_markdown_flags(totals_df, features_df)
        .withColumns(
            {"day": F.unix_date("real_date"), "weekday": F.weekday("real_date")}
        )
        .withColumns(lag_features)
        .withColumns(derived_columns)
        .fillna(0.0, list(FEATURE_COLUMNS))
        .select("store", "real_date", "cents", "level", "rule_cents", *FEATURE_COLUMNS)
    )


def holdout_forecasts(
    totals_df: DataFrame, features_df: DataFrame, holdout_days: int = 56
) -> DataFrame:
    """Train on all but the last ``holdout_days`` and forecast each holdout week one week ahead.

    Only weeks that the two-week rule can also forecast are returned, so the two can be compared.
    """
    examples_df = materialize(build_weekly_examples(totals_df, features_df))
    day = F.unix_date("real_date")
    (last_day,) = examples_df.agg(F.max(day)).first()
    is_holdout = day > (last_day or 0) - holdout_days
    model = NextWeekModel.fit(examples_df.filter(~is_holdout))
    return examples_df.filter(is_holdout & known("rule_cents")).select(
        "store",
        "real_date",
        cents_to_rounded_amount().alias("actual_sales"),
        cents_to_rounded_amount("rule_cents").alias("rule_sales"),
        cents_to_rounded_amount(model.predicted_cents()).alias("predicted_sales"),
    )


def upcoming_forecasts(totals_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Train on the full history and forecast the Friday after each store's latest Friday."""
    totals_df = materialize(totals_df.filter(is_friday(F.col("real_date"))))
    upcoming_df = totals_df.groupBy("store").agg(
        F.date_add(F.max("real_date"), DAYS_PER_WEEK).alias("real_date")
    )
    extended_df = totals_df.unionByName(upcoming_df, allowMissingColumns=True)
    examples_df = materialize(build_weekly_examples(extended_df, features_df))
    forecast = NextWeekModel.fit(examples_df).predicted_cents()
    return examples_df.filter(F.col("cents").isNull()).select(
        "store",
        F.col("real_date").alias("next_week"),
        cents_to_rounded_amount(forecast).alias("predicted_sales"),
    )
