"""Sales performance: store averages, best and worst stores, top departments and rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.dates import parse_week_date
from tillbook.functions.numbers import (
    CENTS_PER_UNIT,
    cents_to_rounded_amount,
    round_percent,
    cents_to_amount,
    to_cents,
    round_cents,
)
from tillbook.operators.joins import join_lookup
from tillbook.operators.ranking import (
    rank_descending,
    top_n_per_group,
    with_global_min_max,
)
from tillbook.operators.stores import store_areas, store_types
from tillbook.operators.weeks import STORE_WEEK

# Must be a power of two for the bit mask. With pmod, Spark would push a null filter down to just
# one side of the join and scan the sales twice.
_TIE_BLOCKS = 32
_PER_AREA_DECIMALS = 6


def store_averages(weekly_totals: DataFrame) -> DataFrame:
    """Compute each store's mean weekly total as ``avg_sales``. Missing weeks are not zero-filled."""
    return weekly_totals.groupBy("store").agg(
        cents_to_rounded_amount(F.avg("cents")).alias("avg_sales")
    )


def above_average_weeks(weekly_totals: DataFrame) -> DataFrame:
    """Return the weekly totals strictly above their store's mean, excluding null stores."""
    valid_totals = weekly_totals.filter(known("store", "cents")).select(
        *STORE_WEEK, "cents"
    )
    store_means = valid_totals.groupBy("store").agg(F.avg("cents").alias("mean"))
    return (
        join_lookup(valid_totals, store_means, ["store"])
        .filter(F.col("cents") > F.col("mean"))
        .drop("mean")
    )


def best_and_worst(
    store_metrics: DataFrame, metric_col: str = "avg_sales"
) -> DataFrame:
    """Pair the stores with the highest and the lowest ``metric_col``.

    Ties are kept, so the result is the cross product of the best and worst stores. The join is
    salted to spread the output over several tasks when many stores tie.
    """
    with_bounds = with_global_min_max(store_metrics, metric_col)
    best = with_bounds.filter(F.col(metric_col) == F.col("highest")).select(
        F.col("store").alias("max_store"),
        F.col(metric_col).alias("max_performance"),
        F.hash("store").bitwiseAND(_TIE_BLOCKS - 1).alias("block"),
    )
    worst = with_bounds.filter(F.col(metric_col) == F.col("lowest")).select(
        F.col("store").alias("min_store"),
        F.col(metric_col).alias("min_performance"),
        F.explode(F.sequence(F.lit(0), F.lit(_TIE_BLOCKS - 1))).alias("block"),
    )
    return best.join(worst, "block").drop("block")


def rank_by_area(weekly_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank stores within their type by mean weekly sales per unit of floor area."""
    store_means = weekly_totals.groupBy("store").agg(F.avg("cents").alias("cents"))
    sales_per_area = F.try_divide(F.col("cents"), F.col("store_size") * CENTS_PER_UNIT)
    sales_densities = store_means.join(store_areas(stores), "store").select(
        "store",
        "store_type",
        "store_size",
        F.round(sales_per_area, _PER_AREA_DECIMALS).alias("sales_per_area"),
    )
    return rank_descending(sales_densities, "store_type", "sales_per_area", "type_rank")


def top_departments(sales: DataFrame, n: int) -> DataFrame:
    """Return each store's ``n`` best-selling departments and their share of the store's sales."""
    dept_totals = (
        sales.filter(known("store", "dept", "weekly_sales"))
        .groupBy("store", "dept")
        .agg(round_cents(F.sum(to_cents())).alias("cents"))
    )
    store_totals = dept_totals.groupBy("store").agg(F.sum("cents").alias("store_cents"))
    top_depts = top_n_per_group(
        dept_totals, ["store"], [F.desc("cents"), F.asc("dept")], n, "dept_rank"
    )
    share = F.when(
        F.col("store_cents") > 0, 100 * F.col("cents") / F.col("store_cents")
    )
    return top_depts.join(store_totals, "store").select(
        "store",
        "dept_rank",
        "dept",
        cents_to_amount(F.col("cents")).alias("total_sales"),
        round_percent(share).alias("share_percent"),
    )


def rollup_by_type_and_month(weekly_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up sales by store type, year and month, with subtotals and a chain-wide grand total.

    ``detail_level`` is the number of active grouping columns. It distinguishes a subtotal from a
    group with a null type or date. Weeks are pre-aggregated by store and month before the rollup
    expands each row once per level.
    """
    parsed_date = parse_week_date()
    monthly_totals = weekly_totals.groupBy(
        "store",
        F.year(parsed_date).alias("sales_year"),
        F.month(parsed_date).alias("sales_month"),
    ).agg(F.sum("row_count").alias("row_count"), F.sum("cents").alias("cents"))
    rollup_cols = ["store_type", "sales_year", "sales_month"]
    return (
        join_lookup(monthly_totals, store_types(stores), ["store"], "left", copies=1)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.sum("row_count").alias("row_count"),
            F.count_distinct("store").alias("store_count"),
            cents_to_rounded_amount(F.sum("cents")).alias("total_sales"),
        )
        .select("detail_level", *rollup_cols, "row_count", "store_count", "total_sales")
    )


def control_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute row count, distinct store count and total sales per key for load reconciliation."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("store").alias("store_count"),
        cents_to_rounded_amount(F.sum(to_cents())).alias("total_sales"),
    )
