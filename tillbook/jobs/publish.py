"""Publish the eleven standard reports as warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.load import read_feeds, rebuild_tables
from tillbook.jobs.totals import refresh_week_totals
from tillbook.operators.scorecard import build_standard_reports, week_measures
from tillbook.schemas import FEATURES
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse

ROW_COUNTS = "row_counts"


def publish(warehouse: Warehouse, results: dict[str, DataFrame]) -> None:
    """Write each result to the table of the same name. Each overwrite is atomic."""
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).overwrite(results[name]),
        results,
    )


def publish_reports(warehouse: Warehouse) -> list[str]:
    """Publish all standard reports and return their names. Sales are read incrementally."""
    measures = week_measures(refresh_week_totals(warehouse), warehouse.read(FEATURES))
    reports = build_standard_reports(materialize(measures))
    publish(warehouse, reports)
    return list(reports)


def publish_from_files(
    spark: SparkSession, input_dir: str, output_dir: str, line_end: str | None = None
) -> Warehouse:
    """Build a warehouse from input files, then publish its row counts and all reports."""
    warehouse = Warehouse(spark, output_dir)
    counts = rebuild_tables(warehouse, read_feeds(spark, input_dir, line_end))
    publish(warehouse, {ROW_COUNTS: counts})
    publish_reports(warehouse)
    return warehouse
