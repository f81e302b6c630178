"""Sales forecasts and accuracy evaluations that supplement the standard report."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import dept_season, next_week
from tillbook.operators import forecast
from tillbook.operators.weeks import STORE_DEPT
from tillbook.plans.inputs import (
    get_dated_weekly_totals,
    get_dept_weekly_totals,
    features,
    sales,
)


def dept_next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's sales per store and department using two-week extrapolation."""
    return forecast.next_week(get_dept_weekly_totals(spark, data_dir), STORE_DEPT)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest two-week extrapolation against a naive last-value baseline for each store."""
    return forecast.backtest(get_dated_weekly_totals(spark, data_dir))


def store_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's sales from a linear trend fitted to each store's full history."""
    return forecast.linear_trend(get_dated_weekly_totals(spark, data_dir))


def smoothed_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next four weeks of sales per store using Holt's linear trend method."""
    return forecast.holt_trend(get_dated_weekly_totals(spark, data_dir))


def learned_next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the next-week model with two-week extrapolation on an eight-week holdout set."""
    return next_week.holdout_forecasts(
        get_dated_weekly_totals(spark, data_dir), features(spark, data_dir)
    )


def learned_upcoming_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales for each store's next unreported week using the trained model."""
    return next_week.upcoming_forecasts(
        get_dated_weekly_totals(spark, data_dir), features(spark, data_dir)
    )


def learned_dept_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a holdout quarter per store and department, with a mean baseline for comparison."""
    return dept_season.holdout_forecasts(
        sales(spark, data_dir), features(spark, data_dir)
    )
