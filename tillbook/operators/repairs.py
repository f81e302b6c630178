"""Suggested data corrections and impact analysis for pending ones. No changes are applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once, known
from tillbook.functions.dates import (
    parse_week_date_lenient,
    is_friday,
    nearest_friday,
    parse_week_date,
)
from tillbook.functions.numbers import cents_to_rounded_amount, to_cents
from tillbook.operators.forecast import next_week
from tillbook.operators.joins import join_lookup, join_sparse
from tillbook.operators.merges import (
    SALES_KEY,
    corrected_keys,
    latest_corrections,
    restated_sales,
)
from tillbook.operators.performance import store_averages
from tillbook.operators.weeks import STORE_DEPT, STORE_WEEK, week_totals
from tillbook.sources.scratch import materialize

# Lower bound on the standard deviation of a department's log10 amounts: about two percent.
_MIN_STDDEV = 0.01


def suggest_date_repairs(sales: DataFrame) -> DataFrame:
    """Suggest the nearest Friday for each key whose ``week_date`` is not a valid Friday.

    A misdated row creates its own small weekly total, which lowers the store's average.
    ``proposed_date`` is null if lenient parsing fails. ``fills_gap`` is true if the department has
    no row on the proposed date, which is good evidence for the suggestion.
    """
    is_valid_friday = is_friday(parse_week_date()).eqNullSafe(True)
    proposed_date = F.date_format(
        nearest_friday(parse_week_date_lenient(F.col("week_date"))), "dd/MM/yyyy"
    )
    misdated = materialize(
        week_totals(
            sales.filter(known(*STORE_DEPT) & ~is_valid_friday), STORE_DEPT
        ).select(
            *SALES_KEY,
            "row_count",
            cents_to_rounded_amount().alias("weekly_sales"),
            proposed_date.alias("proposed_date"),
        )
    )
    join_keys = [*STORE_DEPT, "proposed_date"]
    proposed_keys = misdated.select(*join_keys).distinct()
    existing_keys = sales.select(*SALES_KEY).toDF(*join_keys)
    matched_keys = join_sparse(
        existing_keys, proposed_keys, join_keys, "left_semi"
    ).distinct()
    fills_gap = known("proposed_date") & F.col("taken").isNull()
    flagged = join_lookup(
        misdated, matched_keys.withColumn("taken", F.lit(True)), join_keys, "left"
    )
    return flagged.select(*misdated.columns, fills_gap.alias("fills_gap"))


def find_misplaced_decimals(
    sales: DataFrame, min_rows: int = 8, z_threshold: float = 4
) -> DataFrame:
    """Find outlier amounts that would fit their department if the decimal point were shifted.

    Amounts are compared on a log10 scale with the mean and standard deviation for their store and
    department. Both are leave-one-out statistics, so an outlier cannot mask itself by inflating the
    variance. They need only aggregate sums, regardless of the department's row count.
    """
    positive_sales = sales.filter(known(*STORE_DEPT) & (F.col("weekly_sales") > 0))
    log_sales = F.log10("weekly_sales")
    dept_stats = (
        positive_sales.groupBy(*STORE_DEPT)
        .agg(
            F.count("*").alias("n"),
            F.sum(log_sales).alias("sum"),
            F.sum(log_sales * log_sales).alias("squares"),
        )
        .filter(F.col("n") >= min_rows)
    )
    other_count = F.col("n") - 1
    mean = (F.col("sum") - log_sales) / other_count
    variance = (F.col("squares") - log_sales * log_sales) / other_count - mean * mean
    tolerance = z_threshold * F.sqrt(F.greatest(variance, F.lit(_MIN_STDDEV**2)))
    deviation = F.col("gap")
    decimal_shift = F.rint("gap")
    return (
        join_lookup(positive_sales, dept_stats, STORE_DEPT, copies=1)
        .select(
            *SALES_KEY,
            "weekly_sales",
            evaluate_once(gap=log_sales - mean, tolerance=tolerance),
        )
        .filter(
            (F.abs(deviation) > F.col("tolerance"))
            & (F.abs(deviation - decimal_shift) <= F.col("tolerance"))
        )
        .select(
            *SALES_KEY,
            "weekly_sales",
            decimal_shift.cast("int").alias("places_slipped"),
            cents_to_rounded_amount(to_cents() / F.pow(10, decimal_shift)).alias(
                "proposed_sales"
            ),
        )
    )


def correction_impact(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute each affected store's average and forecast before and after the corrections.

    Both versions come from one aggregation: superseded sales rows are flagged rather than dropped,
    then summed with the restated rows into before and after totals for each week.
    """
    latest = materialize(latest_corrections(corrections))
    removal_flags = corrected_keys(latest).withColumn("removed", F.lit(True))
    flagged_sales = (
        join_sparse(sales.filter(known("store")), removal_flags, SALES_KEY, "left")
        .unionByName(restated_sales(latest).withColumn("added", F.lit(True)), True)
        .fillna(False, ["removed", "added"])
    )
    # Co-locate each store's weeks so the summaries below shuffle per-store results, not every week.
    weekly_totals = materialize(
        flagged_sales.groupBy(*STORE_WEEK)
        .agg(
            F.count("*").alias("rows"),
            F.count_if("removed").alias("removed_rows"),
            F.count_if("added").alias("added_rows"),
            F.sum(F.when(~F.col("added"), to_cents())).alias("before"),
            F.sum(F.when(~F.col("removed"), to_cents())).alias("after"),
        )
        .hint("rebalance", "store")
    )

    def compute_metrics(version: str, excluded_count: Column) -> DataFrame:
        totals = weekly_totals.filter(F.col("rows") > excluded_count).withColumnRenamed(
            version, "cents"
        )
        forecasts = next_week(totals).select("store", "next_week_sales")
        metrics = store_averages(totals).join(forecasts, "store", "left")
        return metrics.toDF(
            "store", f"avg_sales_{version}", f"next_week_sales_{version}"
        )

    return (
        weekly_totals.groupBy("store")
        .agg(
            F.sum("removed_rows").alias("removed_rows"),
            F.sum("added_rows").alias("added_rows"),
        )
        .filter(F.col("removed_rows") + F.col("added_rows") > 0)
        .join(compute_metrics("before", F.col("added_rows")), "store", "left")
        .join(compute_metrics("after", F.col("removed_rows")), "store", "left")
    )
