"""Data quality checks to run before relying on the reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import audits, repairs, trends
from tillbook.plans.inputs import (
    get_dated_weekly_totals,
    features,
    sales,
    get_store_weekly_totals,
    stores,
)
from tillbook.schemas import CORRECTIONS, SALES, SALES_LINES, SCHEMAS
from tillbook.sources.datasets import read_table


def audit_sales_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales rows that fail each of ten data quality checks."""
    return audits.audit_sales(sales(spark, data_dir), stores(spark, data_dir))


def audit_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per sales file that a load would silently pad, truncate or parse as null."""
    return audits.audit_files(read_table(spark, data_dir, SALES_LINES), SCHEMAS[SALES])


def audit_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks with mismatches between sales and features for each store."""
    return audits.find_week_mismatches(
        sales(spark, data_dir), features(spark, data_dir)
    )


def missing_week_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive weeks missing from each store's sales."""
    return trends.find_missing_weeks(get_store_weekly_totals(spark, data_dir))


def unusual_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each store's weekly sales, such as those caused by misplaced decimals."""
    return trends.find_outlier_weeks(get_dated_weekly_totals(spark, data_dir))


def proposed_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely intended Friday for misdated sales and flag whether it fills a gap."""
    return repairs.suggest_date_repairs(sales(spark, data_dir))


def slipped_decimal_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales rows with a likely misplaced decimal point and suggest corrected amounts."""
    return repairs.find_misplaced_decimals(sales(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of pending corrections on each store's average sales and forecast."""
    corrections_df = read_table(spark, data_dir, CORRECTIONS)
    return repairs.correction_impact(sales(spark, data_dir), corrections_df)
