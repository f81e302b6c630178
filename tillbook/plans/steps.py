"""Intermediate results for tracing a published metric back to the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_week_date
from tillbook.functions.numbers import (
    cents_to_rounded_amount,
    cents_to_amount,
    to_cents,
)
from tillbook.operators import factors, forecast, lift, performance, trends, weeks
from tillbook.operators.factors import REPORTED_FACTORS
from tillbook.operators.ranking import top_n_rows, with_global_min_max
from tillbook.plans.inputs import (
    get_dated_weekly_totals,
    features,
    sales,
    get_store_weekly_totals,
    stores,
)
from tillbook.plans.reports import compute_store_lifts
from tillbook.plans.sales import latest_weeks_per_store


def stores_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores table sorted by store number."""
    return stores(spark, data_dir).orderBy("store")


def stores_of_other_types(
    spark: SparkSession, data_dir: str, store_type: str = "A"
) -> DataFrame:
    """Return the store rows whose type is non-null and differs from ``store_type``."""
    return stores(spark, data_dir).filter(F.col("store_type") != store_type)


def holiday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows where ``is_holiday`` is true."""
    return sales(spark, data_dir).filter("is_holiday")


def largest_postings(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` sales rows by amount, to help find outliers that inflate an average."""
    sales_df = sales(spark, data_dir)
    return top_n_rows(
        sales_df, [F.desc("weekly_sales"), *map(F.asc, sales_df.columns)], n, "place"
    )


def mean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount per sales row by store and department, rounded to the cent."""
    mean_amount = cents_to_rounded_amount(F.avg(to_cents())).alias("mean_posting")
    return sales(spark, data_dir).groupBy(*weeks.STORE_DEPT).agg(mean_amount)


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sales ``week_date`` string with its row count and parsed date."""
    date_counts_df = (
        sales(spark, data_dir).groupBy("week_date").agg(F.count("*").alias("row_count"))
    )
    return date_counts_df.withColumn("real_date", parse_week_date())


def report_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature columns used by the reports."""
    return features(spark, data_dir).select(
        *weeks.STORE_WEEK,
        *REPORTED_FACTORS,
        factors.has_markdown().alias("is_promoted"),
    )


def weeks_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all store-week totals, sorted by store and then newest week first."""
    weekly_sales_df = weeks.format_weeks(get_store_weekly_totals(spark, data_dir))
    return weekly_sales_df.orderBy("store", *weeks.newest_first())


def numbered_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all store-week totals, ranked newest first within each store."""
    return weeks.numbered_weeks(get_store_weekly_totals(spark, data_dir))


def latest_quarter_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's 13 latest weeks."""
    return latest_weeks_per_store(spark, data_dir, n=13)


def above_average_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-weeks with sales above the store's average."""
    return weeks.format_weeks(
        performance.above_average_weeks(get_store_weekly_totals(spark, data_dir))
    )


def mean_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's unrounded average weekly sales and the number of weeks averaged."""
    agg_exprs = [
        F.count("cents").alias("week_count"),
        cents_to_amount(F.avg("cents")).alias("avg_sales"),
    ]
    return get_store_weekly_totals(spark, data_dir).groupBy("store").agg(*agg_exprs)


def average_sales_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max and min of average weekly sales across stores."""
    averages_df = performance.store_averages(get_store_weekly_totals(spark, data_dir))
    return averages_df.agg(F.max("avg_sales"), F.min("avg_sales")).toDF(
        "max_sales", "min_sales"
    )


def averages_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's average weekly sales with the max and min across stores."""
    with_min_max_df = with_global_min_max(
        performance.store_averages(get_store_weekly_totals(spark, data_dir)),
        "avg_sales",
    )
    return with_min_max_df.withColumnsRenamed(
        {"highest": "max_sales", "lowest": "min_sales"}
    )


def extreme_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each store with the highest or lowest average sales, including ties."""
    avg_sales = F.col("avg_sales")
    flagged_df = averages_in_range(spark, data_dir).select(
        "store",
        avg_sales,
        (avg_sales == F.col("max_sales")).alias("is_best"),
        (avg_sales == F.col("min_sales")).alias("is_worst"),
    )
    return flagged_df.filter(F.col("is_best") | F.col("is_worst"))


def factor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-store factor means that the lift reports use as thresholds."""
    return factors.factor_means(features(spark, data_dir), REPORTED_FACTORS)


def fuel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuel report's input: weekly totals joined to fuel price and its per-store mean."""
    features_df = factors.with_factor_means(features(spark, data_dir), ["fuel_price"])
    weekly_totals_df = get_store_weekly_totals(spark, data_dir)
    return factors.format_pairs(
        weekly_totals_df, features_df, ["fuel_price", "fuel_price_mean"]
    )


def _compute_lift_means(spark: SparkSession, data_dir: str, cause: str) -> DataFrame:
    lifts_df = compute_store_lifts(spark, data_dir, cause).filter(
        F.col(f"{cause}_weeks") > 0
    )
    return lifts_df.select(
        "store",
        cents_to_rounded_amount(f"{cause}_baseline").alias("avg_sales"),
        cents_to_rounded_amount(f"{cause}_chosen").alias("avg_subset"),
    )


def fuel_lift_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's fuel lift inputs: mean sales for all joined rows and high-price rows."""
    return _compute_lift_means(spark, data_dir, "fuel_price")


def holiday_lift_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's holiday lift inputs: mean sales for all weeks and holiday weeks."""
    return _compute_lift_means(spark, data_dir, lift.HOLIDAY)


def best_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar months with the highest and lowest average weekly sales, side by side."""
    return trends.peak_and_trough_months(get_dated_weekly_totals(spark, data_dir))


def cpi_lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mean lift across stores for high CPI weeks."""
    return lift.lift_summary(compute_store_lifts(spark, data_dir, "cpi"), "cpi")


def last_two_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two weeks used for each store's forecast and the number of days between them."""
    return forecast.last_two_weeks(get_store_weekly_totals(spark, data_dir)).select(
        "store",
        "last_week",
        cents_to_rounded_amount("last_cents").alias("last_week_sales"),
        "this_week",
        cents_to_rounded_amount("this_cents").alias("this_week_sales"),
        F.datediff("this_week", "last_week").alias("days_apart"),
    )


def week_on_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated store-week's percent change in sales from exactly seven days earlier."""
    return trends.weekly_changes(get_dated_weekly_totals(spark, data_dir))


def past_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling forecasts, extrapolated from the two latest weeks as of each dated store-week."""
    return trends.rolling_forecasts(get_dated_weekly_totals(spark, data_dir))
