"""Sales by week, store, department and period."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import cents_to_rounded_amount
from tillbook.models.segments import segment_stores
from tillbook.models.store_levels import season_adjusted_levels
from tillbook.operators import estimates, performance, trends, weeks
from tillbook.plans.inputs import (
    get_dated_weekly_totals,
    sales,
    get_store_weekly_totals,
    stores,
)


def weekly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate department sales into store-week totals with parsed dates."""
    return weeks.format_weeks(get_store_weekly_totals(spark, data_dir))


def latest_weeks_per_store(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return each store's ``n`` latest weeks, ranked newest first."""
    return weeks.latest_weeks(get_store_weekly_totals(spark, data_dir), n).select(
        "store",
        "seqnum",
        "week_date",
        "real_date",
        cents_to_rounded_amount().alias("weekly_sales"),
    )


def browse_weeks_sorted(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """Return the first ``n`` store-week totals, sorted by store and then newest week first."""
    return weeks.browse_weeks(get_store_weekly_totals(spark, data_dir), n)


def store_rank_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores within each store type by weekly sales per unit of floor area."""
    return performance.rank_by_area(
        get_store_weekly_totals(spark, data_dir), stores(spark, data_dir)
    )


def top_departments_per_store(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return each store's ``n`` best-selling departments and their share of its sales."""
    return performance.top_departments(sales(spark, data_dir), n)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by store type, year and month, with subtotals that cover every row."""
    weekly_totals_df = get_store_weekly_totals(spark, data_dir)
    return performance.rollup_by_type_and_month(
        weekly_totals_df, stores(spark, data_dir)
    )


def chain_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide weekly sales, week-over-week change and a one-week linear forecast."""
    return trends.chain_trend(get_store_weekly_totals(spark, data_dir))


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year same-store growth, so openings and closures do not distort it."""
    return trends.same_store_growth(get_dated_weekly_totals(spark, data_dir))


def store_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's weekly sales with trailing averages and year-to-date totals."""
    return trends.moving_averages(get_dated_weekly_totals(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of sales amounts per department."""
    return estimates.approx_amount_quantiles(sales(spark, data_dir))


def approx_active_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of active stores per department, monthly and overall."""
    return estimates.active_stores(sales(spark, data_dir))


def season_adjusted_store_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's sales level, seasonally adjusted for the weeks it was active."""
    return season_adjusted_levels(get_dated_weekly_totals(spark, data_dir))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by seasonal sales profile."""
    return segment_stores(get_dated_weekly_totals(spark, data_dir))
