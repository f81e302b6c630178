"""Sales time series analysis: moving averages, growth, gaps and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.dates import DAYS_PER_WEEK, is_friday
from tillbook.functions.numbers import (
    extrapolate,
    percent_change,
    cents_to_rounded_amount,
    round_percent,
    cents_to_amount,
    round_cents,
)
from tillbook.operators.weeks import store_history, with_real_date

# 52 whole weeks, so that a Friday is compared with a Friday.
DAYS_PER_TRADING_YEAR = 364


def moving_averages(totals_by_date: DataFrame) -> DataFrame:
    """Compute trailing 4-week and 13-week averages and year-to-date sales for each store-week.

    Window frames are measured in days, so a missing week neither counts as zero nor extends them.
    """

    def trailing_average(days_back: int) -> Column:
        return cents_to_amount(
            F.avg("cents").over(store_window.rangeBetween(-days_back, 0))
        )

    store_window = Window.partitionBy("store").orderBy("day")
    ytd_window = Window.partitionBy("store", F.year("real_date")).orderBy("day")
    return (
        totals_by_date.withColumns(
            {"cents": round_cents(F.col("cents")), "day": F.unix_date("real_date")}
        )
        .withColumns(
            {f"avg_{n}_weeks": trailing_average(n * DAYS_PER_WEEK - 1) for n in (4, 13)}
        )
        .select(
            "store",
            "real_date",
            cents_to_amount(F.col("cents")).alias("weekly_sales"),
            "avg_4_weeks",
            "avg_13_weeks",
            cents_to_amount(F.sum("cents").over(ytd_window)).alias("year_to_date"),
        )
    )


def weekly_changes(totals_by_date: DataFrame) -> DataFrame:
    """Compute each store's week-over-week percent change; null without a total seven days earlier."""
    prior_week_cents = F.max("cents").over(
        store_history().rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    return totals_by_date.withColumn("previous", prior_week_cents).select(
        "store",
        "real_date",
        cents_to_rounded_amount().alias("weekly_sales"),
        round_percent(percent_change(F.col("cents"), F.col("previous"))).alias(
            "percent_change"
        ),
    )


def rolling_forecasts(totals_by_date: DataFrame) -> DataFrame:
    """Extrapolate next week's sales from each store-week and the previous total, however old."""
    return totals_by_date.withColumn(
        "previous", F.lag("cents").over(store_history())
    ).select(
        "store",
        "real_date",
        cents_to_rounded_amount().alias("weekly_sales"),
        cents_to_rounded_amount(extrapolate(F.col("cents"), F.col("previous"))).alias(
            "next_week_sales"
        ),
    )


def peak_and_trough_months(totals_by_date: DataFrame) -> DataFrame:
    """Pair the calendar months with the highest and the lowest mean store-week sales.

    Ties are kept, so the result is the cross product of the best and worst months: at most 144 rows.
    """

    def explode_matching_months(target_avg: Column) -> Column:
        return F.inline(
            F.filter("months", lambda month: month["avg_sales"] == target_avg)
        )

    monthly_means = totals_by_date.groupBy(F.month("real_date").alias("month")).agg(
        cents_to_rounded_amount(F.avg("cents")).alias("avg_sales")
    )
    collected_months = monthly_means.agg(
        F.collect_list(F.struct("month", "avg_sales")).alias("months")
    )
    best = explode_matching_months(F.array_max("months.avg_sales")).alias(
        "max_month", "max_performance"
    )
    worst = explode_matching_months(F.array_min("months.avg_sales")).alias(
        "min_month", "min_performance"
    )
    return collected_months.select("*", best).select("*", worst).drop("months")


def chain_trend(weekly_totals: DataFrame) -> DataFrame:
    """Compute chain-wide sales per date, with week-over-week change and a next-week forecast."""
    chain_totals = with_real_date(
        weekly_totals.filter(known("cents"))
        .groupBy("week_date")
        .agg(
            F.count("store").alias("store_count"),
            round_cents(F.sum("cents")).alias("cents"),
        )
    )
    weekday_window = Window.partitionBy(F.weekday("real_date")).orderBy(
        F.unix_date("real_date")
    )
    prior_week_cents = F.max("cents").over(
        weekday_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    cents = F.col("cents")
    previous = F.col("previous")
    return chain_totals.withColumn("previous", prior_week_cents).select(
        "real_date",
        "store_count",
        cents_to_amount(cents).alias("total_sales"),
        round_percent(percent_change(cents, previous)).alias("percent_change"),
        cents_to_amount(extrapolate(cents, previous)).alias("next_week_sales"),
    )


def same_store_growth(totals_by_date: DataFrame) -> DataFrame:
    """Compute year-over-year growth per date across the stores with sales on both dates."""
    prior_year_window = store_history().rangeBetween(
        -DAYS_PER_TRADING_YEAR, -DAYS_PER_TRADING_YEAR
    )
    current_cents = round_cents(F.sum("cents"))
    prior_year_cents = round_cents(F.sum("earlier_cents"))
    return (
        totals_by_date.withColumn(
            "earlier_cents", F.max("cents").over(prior_year_window)
        )
        .filter(known("earlier_cents"))
        .groupBy("real_date")
        .agg(
            F.count("*").alias("store_count"),
            cents_to_amount(current_cents).alias("this_year_sales"),
            cents_to_amount(prior_year_cents).alias("last_year_sales"),
            round_percent(percent_change(current_cents, prior_year_cents)).alias(
                "percent_change"
            ),
        )
    )


def find_missing_weeks(weekly_totals: DataFrame) -> DataFrame:
    """Find gaps of one or more weeks between the Fridays on which each store reported."""
    real_date = F.col("real_date")
    previous_date = F.col("previous")
    reported_weeks = with_real_date(weekly_totals.filter(known("store"))).filter(
        is_friday(real_date)
    )
    return (
        reported_weeks.withColumn("previous", F.lag(real_date).over(store_history()))
        .filter(F.datediff(real_date, previous_date) > DAYS_PER_WEEK)
        .select(
            "store",
            F.date_add(previous_date, DAYS_PER_WEEK).alias("first_missing"),
            F.date_sub(real_date, DAYS_PER_WEEK).alias("last_missing"),
            (F.datediff(real_date, previous_date) / DAYS_PER_WEEK - 1)
            .cast("int")
            .alias("weeks_missing"),
        )
    )


def find_outlier_weeks(
    totals_by_date: DataFrame, mad_threshold: float = 5, min_weeks: int = 8
) -> DataFrame:
    """Find the weeks more than ``mad_threshold`` MADs from their store's median.

    The median and median absolute deviation (MAD) are used because the outliers themselves would
    inflate the mean and variance.
    """
    store_window = Window.partitionBy("store")
    cents, mad = F.col("cents"), F.col("spread")
    abs_deviation = F.abs(cents - F.col("median"))
    return (
        totals_by_date.withColumn("cents", round_cents(cents))
        .withColumns(
            {
                "median": F.median(cents).over(store_window),
                "weeks": F.count("*").over(store_window),
            }
        )
        .withColumn("spread", F.median(abs_deviation).over(store_window))
        .filter(
            (F.col("weeks") >= min_weeks)
            & (mad > 0)
            & (abs_deviation > mad_threshold * mad)
        )
        .select(
            "store",
            "real_date",
            cents_to_amount(cents).alias("weekly_sales"),
            cents_to_amount(F.col("median")).alias("median_sales"),
            cents_to_amount(mad).alias("median_deviation"),
        )
    )
