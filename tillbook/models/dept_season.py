"""Seasonal forecasts per store and department, for any horizon the calendar covers.

Weekly sales are modelled as the store-department level times three learned seasonal indices:
department by holiday, department by month, and store by month. Each index pools many series, so it
can be estimated from a year or two of noisy weekly data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.numbers import clip, cents_to_rounded_amount, cents_to_amount
from tillbook.operators.factors import holiday_dates
from tillbook.operators.joins import DEFAULT_COPIES, join_lookup
from tillbook.operators.weeks import STORE_DEPT, dated_totals
from tillbook.sources.scratch import materialize

# Grouping keys of the seasonal indices. Each is fitted to the residuals of the previous ones.
INDEX_KEYS = (("dept", "holiday"), ("dept", "month"), ("store", "month"))

# Prior weight, in weeks, that shrinks an index towards 1 when data is sparse.
_PRIOR_WEEKS = 4.0
# Clip ratios so that an outlier, such as a misplaced decimal point, cannot distort an index.
_RATIO_RANGE = (0.25, 4.0)


@dataclass(frozen=True)
class SeasonalModel:
    """Per-series ``baseline`` (simple mean) and ``level``, plus one table per seasonal index."""

    levels: DataFrame
    indices: dict[tuple[str, ...], DataFrame]

    @classmethod
    def fit(cls, totals_df: DataFrame) -> "SeasonalModel":
        """Fit on weekly totals with ``store``, ``dept``, ``real_date``, ``holiday`` and ``cents``.

        The input is scanned once and aggregated to at most 24 rows per series before fitting.
        """
        week_count = F.col("weeks")
        baseline = F.col("baseline")
        series_window = Window.partitionBy(*STORE_DEPT)
        ratio = clip(F.try_divide(F.col("cents"), week_count * baseline), *_RATIO_RANGE)
        aggregated_df = materialize(
            totals_df.groupBy(
                *STORE_DEPT, F.month("real_date").alias("month"), "holiday"
            )
            .agg(F.count("*").alias("weeks"), F.sum("cents").alias("cents"))
            .withColumn(
                "baseline",
                F.sum("cents").over(series_window)
                / F.sum(week_count).over(series_window),
            )
            .withColumn("ratio", F.when(baseline > 0, ratio))
            .drop("cents")
        )
        observed = F.sum(week_count * F.col("ratio"))
        expected = F.sum(F.when(known("ratio"), week_count * F.col("index")))
        indices = {}
        for keys in INDEX_KEYS:
            factor = ((observed + _PRIOR_WEEKS) / (expected + _PRIOR_WEEKS)).alias(
                "factor"
            )
            indices[keys] = materialize(
                _with_seasonal_index(aggregated_df, indices).groupBy(*keys).agg(factor)
            )
        level = F.max(baseline) * F.coalesce(
            F.try_divide(observed, expected), F.lit(1.0)
        )
        levels_df = (
            _with_seasonal_index(aggregated_df, indices)
            .groupBy(*STORE_DEPT)
            .agg(F.max(baseline).alias("baseline"), level.alias("level"))
        )
        return cls(levels_df, indices)

    def predict(self, weeks_df: DataFrame) -> DataFrame:
        """Add ``baseline_sales`` and ``predicted_sales``, dropping series not seen in training."""
        indexed_df = _with_seasonal_index(
            weeks_df.withColumn("month", F.month("real_date")), self.indices
        )
        return indexed_df.join(self.levels, list(STORE_DEPT)).select(
            *weeks_df.columns,
            cents_to_amount(F.col("baseline")).alias("baseline_sales"),
            cents_to_rounded_amount(F.col("level") * F.col("index")).alias(
                "predicted_sales"
            ),
        )


def _with_seasonal_index(
    df: DataFrame, indices: dict[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Add ``index``, the product of each row's seasonal factors. Missing factors default to 1."""
    df = df.withColumn("index", F.lit(1.0))
    for join_keys, factors_df in indices.items():
        num_copies = 1 if "store" in join_keys else DEFAULT_COPIES
        df = (
            join_lookup(df, factors_df, join_keys, "left", num_copies)
            .withColumn("index", F.col("index") * F.coalesce("factor", F.lit(1.0)))
            .drop("factor")
        )
    return df


def holdout_forecasts(
    sales: DataFrame, features: DataFrame, holdout_days: int = 91
) -> DataFrame:
    """Train on all but the last ``holdout_days`` and forecast the entire holdout period at once."""
    totals_df = materialize(dated_totals(sales, STORE_DEPT))
    dates_df = totals_df.select("real_date").distinct()
    holidays_df = holiday_dates(features).withColumn("holiday", F.lit(True))
    calendar_df = materialize(
        dates_df.join(holidays_df, "real_date", "left").fillna({"holiday": False})
    )
    day = F.unix_date("real_date")
    (last_day,) = calendar_df.agg(F.max(day)).first()
    is_holdout = day > (last_day or 0) - holdout_days

    def get_split_totals(split_dates_df: DataFrame) -> DataFrame:
        # Safe to broadcast: at most one row per calendar date.
        return totals_df.join(F.broadcast(split_dates_df), "real_date")

    model = SeasonalModel.fit(get_split_totals(calendar_df.filter(~is_holdout)))
    return model.predict(get_split_totals(calendar_df.filter(is_holdout))).select(
        *STORE_DEPT,
        "real_date",
        cents_to_rounded_amount().alias("actual_sales"),
        "baseline_sales",
        "predicted_sales",
    )
