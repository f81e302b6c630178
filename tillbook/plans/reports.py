"""The eleven standard reports, and the scorecard that joins them."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import forecast, lift, performance, scorecard
from tillbook.plans.inputs import features, sales, get_store_weekly_totals


def compute_store_lifts(spark: SparkSession, data_dir: str, cause: str) -> DataFrame:
    """Compute each store's unrounded sales lift for a factor or for holidays."""
    weekly_totals_df = get_store_weekly_totals(spark, data_dir)
    if cause == lift.HOLIDAY:
        return lift.holiday_lifts(weekly_totals_df)
    return lift.factor_lifts(weekly_totals_df, features(spark, data_dir), [cause])


def _build_store_lift_report(
    spark: SparkSession, data_dir: str, cause: str
) -> DataFrame:
    return lift.lift_by_store(
        compute_store_lifts(spark, data_dir, cause), cause
    ).orderBy("store")


def _build_lift_summary(spark: SparkSession, data_dir: str, cause: str) -> DataFrame:
    return lift.lift_summary(compute_store_lifts(spark, data_dir, cause), cause)


def store_avg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's average weekly sales, sorted by store."""
    return performance.store_averages(get_store_weekly_totals(spark, data_dir)).orderBy(
        "store"
    )


def best_worst_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores with the highest and lowest average weekly sales, including ties."""
    return performance.best_and_worst(
        performance.store_averages(get_store_weekly_totals(spark, data_dir))
    )


def fuel_lift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales lift in high fuel price weeks relative to its weekly average."""
    return _build_store_lift_report(spark, data_dir, "fuel_price")


def fuel_lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mean lift across stores for high fuel price weeks."""
    return _build_lift_summary(spark, data_dir, "fuel_price")


def temperature_lift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales lift in high temperature weeks relative to its weekly average."""
    return _build_store_lift_report(spark, data_dir, "temperature")


def temperature_lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mean lift across stores for high temperature weeks."""
    return _build_lift_summary(spark, data_dir, "temperature")


def unemployment_lift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales lift in high unemployment weeks relative to its weekly average."""
    return _build_store_lift_report(spark, data_dir, "unemployment")


def unemployment_lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mean lift across stores for high unemployment weeks."""
    return _build_lift_summary(spark, data_dir, "unemployment")


def holiday_lift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales lift in holiday weeks relative to its weekly average."""
    return _build_store_lift_report(spark, data_dir, lift.HOLIDAY)


def holiday_lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mean lift across stores for holiday weeks."""
    return _build_lift_summary(spark, data_dir, lift.HOLIDAY)


def next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's sales per store by linear extrapolation from its two latest weeks."""
    return forecast.next_week(get_store_weekly_totals(spark, data_dir))


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per store with its average sales, four lift metrics and forecast."""
    metrics_df = scorecard.store_measures(
        sales(spark, data_dir), features(spark, data_dir)
    )
    return scorecard.build_scorecard(metrics_df)
