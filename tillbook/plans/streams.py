"""Streaming jobs that process all available input in the data directory and then stop."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.performance import control_totals
from tillbook.plans.inputs import prepare_working_warehouse
from tillbook.schemas import CORRECTIONS, ENTRIES, FEATURES, SALES, SALES_LINES
from tillbook.sources.datasets import stream_table
from tillbook.streaming import corrections, ingest, reports

DELIVERED_SALES = "delivered_sales"
ENTERED_SALES = "entered_sales"


def stream_load_sales_files(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Stream raw sales lines into a table and return its control totals per file."""
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)
    lines_stream = stream_table(spark, data_dir, SALES_LINES)
    ingest.start_file_load(
        warehouse, lines_stream, into=DELIVERED_SALES
    ).awaitTermination()
    return control_totals(warehouse.read(DELIVERED_SALES), "file_name")


def stream_ingest_sales_lines(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Validate and ingest the entries stream, and return the table of accepted entries."""
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)
    entries_stream = stream_table(spark, data_dir, ENTRIES)
    ingest.start_entry_ingest(
        warehouse, entries_stream, into=ENTERED_SALES
    ).awaitTermination()
    return warehouse.read(ENTERED_SALES)


def stream_store_avg_sales(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Update and return each store's average weekly sales from the sales stream."""
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)
    sales_stream = stream_table(spark, data_dir, SALES)
    reports.start_store_averages(warehouse, sales_stream).awaitTermination()
    return warehouse.read(reports.LIVE_AVERAGES).select(
        "store", "week_count", "avg_sales"
    )


def stream_next_week_forecast(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Update and return each store's next-week forecast from the sales stream."""
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)
    sales_stream = stream_table(spark, data_dir, SALES)
    reports.start_forecasts(warehouse, sales_stream).awaitTermination()
    return warehouse.read(reports.LIVE_FORECASTS)


def stream_fuel_lift(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Update and return each store's fuel price lift from the sales and features streams."""
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)
    sales_stream, features_stream = (
        stream_table(spark, data_dir, name) for name in (SALES, FEATURES)
    )
    reports.start_factor_lift(
        warehouse, sales_stream, features_stream, "fuel_price"
    ).awaitTermination()
    return warehouse.read(reports.get_live_lift_table_name("fuel_price"))


def stream_apply_corrections(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Merge the corrections stream and return each store's resulting row count and total sales."""
    warehouse = prepare_working_warehouse(spark, data_dir, SALES, at=at)
    corrections_stream = stream_table(spark, data_dir, CORRECTIONS)
    corrections.start_correction_merge(warehouse, corrections_stream).awaitTermination()
    return control_totals(warehouse.read(SALES), "store").drop("store_count")


def stream_daily_corrections(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Return correction counts and the maximum age of the corrected weeks per issue date."""
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)
    corrections_stream = stream_table(spark, data_dir, CORRECTIONS)
    corrections.start_daily_figures(warehouse, corrections_stream).awaitTermination()
    return warehouse.read(corrections.DAILY_CORRECTIONS)
