"""Streaming jobs that merge the corrections feed into sales and track its daily volume."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import parse_week_date
from tillbook.jobs.corrections import defer_corrections
from tillbook.operators.merges import without_keys
from tillbook.schemas import SALES
from tillbook.sources.layouts import Layout
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Batch, Table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import start_stream

DAILY_CORRECTIONS = "daily_corrections"


def start_correction_merge(
    warehouse: Warehouse, corrections: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that merges corrections into sales, handling out-of-order arrival.

    Each micro-batch is compared with the log of applied corrections, including voids, so a
    late-arriving older correction never overrides a newer one. Batch jobs maintain the same log and
    can alternate with the stream.

    A micro-batch neither reads nor rewrites sales. Its latest corrections are appended to the
    pending corrections table, applied on read and merged permanently during compaction.
    """
    sales_table = warehouse.core_table(SALES)
    merge_batch = partial(defer_corrections, warehouse)
    return start_stream(
        warehouse, "correction_merge", sales_table, corrections, merge_batch, every
    )


def start_daily_figures(
    warehouse: Warehouse, corrections: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``DAILY_CORRECTIONS`` with counts and maximum age per issue date.

    New corrections are appended to a ledger, and metrics for the affected dates are recomputed. A
    redelivered correction has the same issue date, so deduplication only scans the batch's months.
    """
    issue_date = F.col("issued_at").cast("date")
    issued = corrections.select(
        "correction_id",
        issue_date.alias("issue_date"),
        "store",
        "is_void",
        F.datediff(issue_date, parse_week_date()).alias("age_days"),
    )
    ledger = warehouse.ensure(
        f"{DAILY_CORRECTIONS}_ledger", issued.schema, Layout.ISSUE_MONTH
    )
    report = warehouse.ensure(
        DAILY_CORRECTIONS, _aggregate_daily_metrics(ledger.read()).schema
    )
    update_metrics = partial(_update_daily_metrics, report, ledger)
    return start_stream(
        warehouse, DAILY_CORRECTIONS, report, issued, update_metrics, every
    )


def _aggregate_daily_metrics(issued: DataFrame) -> DataFrame:
    return issued.groupBy("issue_date").agg(
        F.count("*").alias("correction_count"),
        F.count_if("is_void").alias("void_count"),
        F.count_distinct("store").alias("store_count"),
        F.max("age_days").alias("max_age_days"),
    )


def _update_daily_metrics(
    report: Table, ledger: Table, issued: DataFrame, batch: Batch
) -> None:
    issued = materialize(issued.distinct())
    months = ledger.periods_of(issued)
    ledger.append(issued.join(ledger.read(months), "correction_id", "left_anti"), batch)
    # At most one row per calendar date, so this is small enough to broadcast.
    dates_df = F.broadcast(issued.select("issue_date").distinct())
    metrics_df = _aggregate_daily_metrics(
        ledger.read(months).join(dates_df, "issue_date", "left_semi")
    )
    report.rewrite(partial(without_keys, keys=dates_df), adding=metrics_df, batch=batch)
