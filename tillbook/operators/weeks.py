"""Weekly sales totals, the basis of every report.

Sales rows are partially aggregated within each task before any shuffle, so even a store with a third
of all rows causes no skew downstream. Totals are kept as ``cents`` (see
``tillbook.functions.numbers``) and converted to amounts only in a report's last step.

There are two kinds of weekly total. ``week_totals`` groups by the raw ``week_date`` string and so
covers every row, including invalid dates. The number of these per store is unbounded, so they are
only ever aggregated or limited to the top N. ``dated_totals`` keeps valid dates only. The calendar
bounds their number per store, so they are safe to use in a window partitioned by store.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once, known
from tillbook.functions.dates import parse_week_date
from tillbook.functions.numbers import cents_to_rounded_amount, to_cents
from tillbook.operators.ranking import top_n_rows, top_n_per_group, with_rows_before

STORE = ("store",)
STORE_DEPT = ("store", "dept")
STORE_WEEK = ("store", "week_date")


def week_totals(sales: DataFrame, keys: Sequence[str] = STORE) -> DataFrame:
    """Aggregate overall and holiday row counts and sales by key and raw ``week_date`` string.

    Null keys form their own groups. Spark prunes any aggregates that the caller does not use.
    """
    cents = to_cents()
    return sales.groupBy(*keys, "week_date").agg(
        F.count("*").alias("row_count"),
        F.sum(cents).alias("cents"),
        F.count_if("is_holiday").alias("holiday_rows"),
        F.sum(F.when(F.col("is_holiday"), cents)).alias("holiday_cents"),
    )


def sum_by_key(totals: DataFrame, keys: Sequence[str] = STORE_WEEK) -> DataFrame:
    """Combine partial totals into one row per key by summing all non-key columns."""
    metric_cols = [name for name in totals.columns if name not in keys]
    return totals.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in metric_cols])


def dated_totals(sales: DataFrame, keys: Sequence[str] = STORE) -> DataFrame:
    """Sum ``cents`` by key and ``real_date``, excluding null keys, null amounts and invalid dates."""
    totals = week_totals(sales.filter(known(*keys, "weekly_sales")), keys)
    return with_real_date(totals).select(*keys, "real_date", "cents")


def with_real_date(df: DataFrame) -> DataFrame:
    """Parse ``week_date`` into ``real_date`` and drop rows without a valid date.

    When applied after an aggregation, this parses once per group rather than once per source row.
    """
    return df.select("*", evaluate_once(real_date=parse_week_date())).filter(
        known("real_date")
    )


def store_history() -> WindowSpec:
    """Return a per-store window in ascending date order. Range frames are measured in days."""
    return Window.partitionBy("store").orderBy(F.unix_date("real_date"))


def newest_first() -> list[Column]:
    """Return the week sort order: date descending, invalid dates last, ties broken by raw string."""
    return [F.desc_nulls_last("real_date"), F.desc_nulls_last("week_date")]


def latest_weeks(
    weekly_totals: DataFrame, n: int, keys: Sequence[str] = STORE
) -> DataFrame:
    """Return the ``n`` latest weekly totals per key with ``real_date``, numbered by ``seqnum``."""
    with_dates = weekly_totals.withColumn("real_date", parse_week_date())
    return top_n_per_group(with_dates, keys, newest_first(), n, "seqnum")


def format_weeks(weekly_totals: DataFrame) -> DataFrame:
    """Format store-week totals for display, with the parsed date and a rounded amount."""
    return weekly_totals.select(
        *STORE_WEEK,
        parse_week_date().alias("real_date"),
        cents_to_rounded_amount().alias("weekly_sales")
    )


def numbered_weeks(weekly_totals: DataFrame) -> DataFrame:
    """Format weekly totals and add ``seqnum``, a per-store row number starting at the latest week."""
    with_offsets = with_rows_before(
        format_weeks(weekly_totals), "store", newest_first(), F.lit(1)
    )
    return with_offsets.withColumn(
        "seqnum", (F.col("rows_before") + 1).cast("int")
    ).drop("rows_before")


def browse_weeks(weekly_totals: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` formatted weekly totals, ordered by store and then latest week first."""
    return top_n_rows(
        format_weeks(weekly_totals), [F.asc("store"), *newest_first()], n, "row_no"
    )
