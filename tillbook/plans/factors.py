"""Analysis of how sales respond to external factors, holidays and markdowns."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.regression import fit_factor_effects
from tillbook.models.significance import lift_significance
from tillbook.operators import factors, lift
from tillbook.operators.factors import FACTORS, REPORTED_FACTORS
from tillbook.operators.weeks import STORE_DEPT
from tillbook.plans.inputs import (
    get_dept_weekly_totals,
    features,
    get_store_weekly_totals,
    stores,
)
from tillbook.plans.reports import compute_store_lifts


def join_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weekly sales totals to all feature rows with the same store and week."""
    return factors.format_pairs(
        get_store_weekly_totals(spark, data_dir), features(spark, data_dir), FACTORS
    )


def high_factor_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return factor values that exceed their store's mean, along with that mean."""
    return factors.above_mean_readings(features(spark, data_dir), REPORTED_FACTORS)


def fill_missing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing factor values, returning one row per store and date."""
    return factors.forward_fill(features(spark, data_dir), FACTORS)


def cpi_lift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales lift in high-CPI weeks relative to its weekly average."""
    return lift.lift_by_store(compute_store_lifts(spark, data_dir, "cpi"), "cpi")


def markdown_lift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's markdown cost and markdown-week lift relative to its weekly average."""
    return lift.markdown_report(
        get_store_weekly_totals(spark, data_dir), features(spark, data_dir)
    )


def fuel_lift_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales lift by department in weeks with high fuel prices."""
    totals_df = get_dept_weekly_totals(spark, data_dir)
    features_df = features(spark, data_dir)
    lifts_df = lift.factor_lifts(totals_df, features_df, ["fuel_price"], STORE_DEPT)
    return lift.lift_by_department(lifts_df, "fuel_price")


def holiday_lift_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales lift by department in holiday weeks."""
    lifts_df = lift.holiday_lifts(get_dept_weekly_totals(spark, data_dir), STORE_DEPT)
    return lift.lift_by_department(lifts_df, lift.HOLIDAY)


def lift_summary_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales lift by store type for fuel price, temperature and unemployment."""
    totals_df = get_store_weekly_totals(spark, data_dir)
    features_df = features(spark, data_dir)
    lifts_df = lift.factor_lifts(totals_df, features_df, REPORTED_FACTORS)
    return lift.lift_by_store_type(lifts_df, stores(spark, data_dir), REPORTED_FACTORS)


def fuel_price_band_response(
    spark: SparkSession, data_dir: str, width: float = 0.25
) -> DataFrame:
    """Compute chain-wide relative sales by fuel price, binned into bands of size ``width``."""
    totals_df = get_store_weekly_totals(spark, data_dir)
    features_df = features(spark, data_dir)
    return factors.relative_sales_by_band(totals_df, features_df, "fuel_price", width)


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between weekly sales and each factor, per store."""
    return factors.correlations(
        get_store_weekly_totals(spark, data_dir), features(spark, data_dir), FACTORS
    )


def factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chain-wide factor, holiday and markdown effects, each controlling for the others."""
    return fit_factor_effects(
        get_store_weekly_totals(spark, data_dir), features(spark, data_dir)
    )


def fuel_lift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p-value of each store's fuel price lift."""
    return lift_significance(
        get_store_weekly_totals(spark, data_dir),
        features(spark, data_dir),
        "fuel_price",
    )
