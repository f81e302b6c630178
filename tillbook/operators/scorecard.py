"""Combined per-store metrics and the eleven standard reports derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.numbers import cents_to_rounded_amount, round_percent
from tillbook.operators.factors import REPORTED_FACTORS
from tillbook.operators.forecast import next_week
from tillbook.operators.lift import (
    HOLIDAY,
    factor_lifts,
    holiday_measures,
    lift_by_store,
    lift_summary,
)
from tillbook.operators.performance import best_and_worst
from tillbook.operators.weeks import week_totals
from tillbook.sources.scratch import materialize

# Maps each lift driver to its prefix in report names and scorecard columns.
CAUSE_NAMES = {
    "fuel_price": "fuel",
    "temperature": "temperature",
    "unemployment": "unemployment",
    HOLIDAY: "holiday",
}

_FORECAST_COLUMNS = (
    "last_week_sales",
    "last_week",
    "this_week_sales",
    "this_week",
    "next_week_sales",
)


def store_measures(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Compute ``week_measures`` from sales rows, materializing the weekly totals in one scan."""
    return week_measures(materialize(week_totals(sales).drop("row_count")), features)


def week_measures(weekly_totals: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the average, lifts and forecast for each store, including the null store.

    Three branches read the materialized weekly totals. All end up partitioned by store, so they
    join without another shuffle.
    """
    base_metrics = weekly_totals.groupBy("store").agg(
        cents_to_rounded_amount(F.avg("cents")).alias("avg_sales"), *holiday_measures()
    )
    lifts = factor_lifts(weekly_totals, features, REPORTED_FACTORS)
    forecasts = next_week(weekly_totals).withColumn("has_forecast", F.lit(True))
    return base_metrics.join(lifts, "store", "left").join(forecasts, "store", "left")


def build_scorecard(store_metrics: DataFrame) -> DataFrame:
    """Return the metrics for each non-null store, rounded for display."""
    change_cols = [
        round_percent(f"{driver}_lift").alias(f"{prefix}_change")
        for driver, prefix in CAUSE_NAMES.items()
    ]
    non_null_stores = store_metrics.filter(known("store"))
    return non_null_stores.select("store", "avg_sales", *change_cols, "next_week_sales")


def build_standard_reports(store_metrics: DataFrame) -> dict[str, DataFrame]:
    """Return the eleven standard reports by name. The null store has an average but no lifts."""
    averages = store_metrics.select("store", "avg_sales")
    reports = {
        "store_avg_sales": averages.orderBy("store"),
        "best_worst_store": best_and_worst(averages),
    }
    non_null_stores = store_metrics.filter(known("store"))
    for driver, prefix in CAUSE_NAMES.items():
        reports[f"{prefix}_lift_by_store"] = lift_by_store(
            non_null_stores, driver
        ).orderBy("store")
        reports[f"{prefix}_lift_summary"] = lift_summary(non_null_stores, driver)
    reports["next_week_forecast"] = store_metrics.filter("has_forecast").select(
        "store", *_FORECAST_COLUMNS
    )
    return reports
