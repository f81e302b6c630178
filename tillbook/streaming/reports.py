"""Streaming reports that are updated incrementally.

Each report is a two-level aggregation (by week, then by store) in which late data updates past
weeks. Spark's streaming aggregations cannot be chained that way, so each micro-batch is aggregated
by week and merged into the minimal state the report needs. Reports are partitioned by store
group, and a batch reads and rewrites only the partitions that contain its stores.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import known
from tillbook.functions.numbers import cents_to_rounded_amount
from tillbook.operators.forecast import next_week
from tillbook.operators.joins import broadcast_if_small, join_lookup
from tillbook.operators.lift import factor_lifts, lift_by_store
from tillbook.operators.merges import without_keys
from tillbook.operators.weeks import (
    STORE,
    STORE_WEEK,
    sum_by_key,
    latest_weeks,
    week_totals,
)
from tillbook.session import run_actions_concurrently
from tillbook.sources.layouts import Layout
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Batch, Table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import start_stream

LIVE_AVERAGES = "live_store_avg_sales"
LIVE_FORECASTS = "live_next_week_forecast"

_STORE_WEEK_SCHEMA = "store bigint, week_date string"


def get_live_lift_table_name(factor: str) -> str:
    """Return the name of the table that ``start_factor_lift`` maintains."""
    return f"live_{factor}_lift"


def _aggregate_weekly_cents(sales: DataFrame) -> DataFrame:
    return week_totals(sales).select(*STORE_WEEK, "cents")


def start_store_averages(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each store's ``week_count`` and ``avg_sales`` in ``LIVE_AVERAGES``.

    The weekly average is total sales divided by the week count, so past weekly totals are not
    needed. The state is a running sum and the weeks already counted, read only for a batch's months.
    """
    report_schema = "store bigint, cents double, week_count bigint, avg_sales double"
    report = warehouse.ensure(LIVE_AVERAGES, report_schema, Layout.STORE)
    counted = warehouse.ensure(
        f"{LIVE_AVERAGES}_weeks", _STORE_WEEK_SCHEMA, Layout.MONTH
    )
    apply_batch = partial(_update_averages, report, counted)
    return start_stream(warehouse, LIVE_AVERAGES, report, sales, apply_batch, every)


def _update_averages(
    report: Table, counted: Table, sales: DataFrame, batch: Batch
) -> None:
    weekly_totals_df = materialize(_aggregate_weekly_cents(sales))
    weeks_with_amount_df = weekly_totals_df.filter(known("cents")).select(*STORE_WEEK)
    new_weeks_df = materialize(
        weeks_with_amount_df.subtract(
            counted.read(counted.periods_of(weekly_totals_df))
        )
    )
    increments_df = weekly_totals_df.select(
        "store", "cents", F.lit(0).alias("week_count")
    ).unionByName(
        new_weeks_df.select("store", F.lit(1).alias("week_count")),
        allowMissingColumns=True,
    )

    def merge_increments(existing_df: DataFrame) -> DataFrame:
        totals_df = sum_by_key(
            existing_df.drop("avg_sales").unionByName(increments_df), STORE
        )
        return totals_df.withColumn(
            "avg_sales", cents_to_rounded_amount(F.try_divide("cents", "week_count"))
        )

    # Write the report first: once the weeks are marked as counted, a retry won't see them as new.
    report.rewrite(merge_increments, report.periods_of(weekly_totals_df), batch)
    counted.append(new_weeks_df, batch)


def start_forecasts(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each store's next-week forecast in ``LIVE_FORECASTS``.

    Only the latest two weeks per store are kept as state. An evicted week can never re-enter the
    latest two, and a retained week has been in the state since its first row, so no sales are missed.
    """
    latest = warehouse.ensure(
        f"{LIVE_FORECASTS}_weeks", f"{_STORE_WEEK_SCHEMA}, cents double", Layout.STORE
    )
    report = warehouse.ensure(
        LIVE_FORECASTS, next_week(latest.read(())).schema, Layout.STORE
    )
    apply_batch = partial(_update_forecasts, report, latest)
    sales_with_store_df = sales.filter(known("store"))
    return start_stream(
        warehouse, LIVE_FORECASTS, report, sales_with_store_df, apply_batch, every
    )


def _update_forecasts(
    report: Table, latest: Table, sales: DataFrame, batch: Batch
) -> None:
    weekly_totals_df = materialize(_aggregate_weekly_cents(sales))
    partitions = latest.periods_of(weekly_totals_df)
    latest.rewrite(
        lambda existing_df: latest_weeks(
            sum_by_key(existing_df.unionByName(weekly_totals_df)), 2
        ),
        partitions,
        batch,
    )
    report.rewrite(lambda _: next_week(latest.read(partitions)), partitions, batch)


def start_factor_lift(
    warehouse: Warehouse,
    sales: DataFrame,
    features: DataFrame,
    factor: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates a factor's lift per store as sales and features arrive independently.

    Both streams feed one query, triggered by new data in either, so the report has a single writer.
    A new reading changes the store's mean and can reclassify any of its weeks. Lift is therefore
    recomputed for a batch's stores from all their weekly totals and readings, not raw sales rows.
    """
    table_name = get_live_lift_table_name(factor)
    report = warehouse.ensure(
        table_name, "store bigint, percent_change double", Layout.STORE
    )
    weeks = warehouse.ensure(
        f"{table_name}_weeks", f"{_STORE_WEEK_SCHEMA}, cents double", Layout.STORE
    )
    readings = warehouse.ensure(
        f"{table_name}_readings", f"{_STORE_WEEK_SCHEMA}, {factor} double", Layout.STORE
    )
    combined_df = (
        sales.drop("dept")
        .withColumn("is_sale", F.lit(True))
        .unionByName(
            features.select(*STORE_WEEK, factor, F.lit(False).alias("is_sale")),
            allowMissingColumns=True,
        )
    )
    apply_batch = partial(_update_lifts, report, weeks, readings, factor)
    return start_stream(
        warehouse,
        table_name,
        report,
        combined_df.filter(known("store")),
        apply_batch,
        every,
    )


def _update_lifts(
    report: Table,
    weeks: Table,
    readings: Table,
    factor: str,
    arrivals: DataFrame,
    batch: Batch,
) -> None:
    def append_and_get_stores(table: Table, df: DataFrame) -> DataFrame:
        df = materialize(df)
        table.append(df, batch)
        return df.select("store")

    def read_for_affected_stores(table: Table) -> DataFrame:
        return join_lookup(
            table.read(partitions), affected_stores_df, STORE, "left_semi"
        )

    is_sale = F.col("is_sale")
    sales_stores_df, feature_stores_df = run_actions_concurrently(
        report.spark,
        lambda: append_and_get_stores(
            weeks, _aggregate_weekly_cents(arrivals.filter(is_sale))
        ),
        lambda: append_and_get_stores(
            readings, arrivals.filter(~is_sale).select(*STORE_WEEK, factor)
        ),
    )
    affected_stores_df = broadcast_if_small(
        materialize(sales_stores_df.union(feature_stores_df).distinct())
    )
    partitions = report.periods_of(affected_stores_df)
    lifts_df = factor_lifts(
        sum_by_key(read_for_affected_stores(weeks)),
        read_for_affected_stores(readings),
        [factor],
    )
    exclude_affected_stores = partial(without_keys, keys=affected_stores_df)
    report.rewrite(
        exclude_affected_stores,
        partitions,
        batch,
        adding=lift_by_store(lifts_df, factor),
    )
