"""File ingestion, exports and end-to-end pipelines from source files to reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import cents_to_rounded_amount, to_cents
from tillbook.jobs.close import MAX_DEFECT_SHARE, CloseInputs, close_week
from tillbook.jobs.intake import delivered_lines, ingest_delivery
from tillbook.jobs.load import (
    FEEDS,
    append_rows,
    list_feed_paths,
    load_lines,
    get_quarantine_table_name,
    reload_table,
    row_counts,
)
from tillbook.jobs.publish import publish_from_files
from tillbook.jobs.upkeep import export_delimited
from tillbook.operators.accounts import requested_accounts
from tillbook.plans.inputs import make_ingest_batch, sales, prepare_working_warehouse
from tillbook.schemas import (
    ACCOUNTS,
    ACCOUNT_REQUESTS,
    CORRECTIONS,
    ENTRIES,
    FEATURES,
    FEATURES_LINES,
    SALES,
    SALES_LINES,
    SCHEMAS,
    STORES,
    STORES_LINES,
    TEXT_WIDTHS,
)
from tillbook.session import run_concurrently, create_small_df
from tillbook.sources.datasets import read_table
from tillbook.sources.delimited import LINE_END, parse_lines, read_lines, write_lines
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import make_scratch_path
from tillbook.sources.warehouse import CORE_TABLES, Warehouse

# Maps each core table to the input table that archives its raw source lines.
RAW_LINE_TABLES = {SALES: SALES_LINES, FEATURES: FEATURES_LINES, STORES: STORES_LINES}


def restore_source_files(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Restore the given tables' source files from archived lines and return their directory."""
    source_dir = make_scratch_path(spark, "delivery")

    def restore_feed(name: str) -> None:
        write_lines(
            read_table(spark, data_dir, RAW_LINE_TABLES[name]),
            f"{source_dir}/{FEEDS[name]}",
        )

    run_concurrently(spark, restore_feed, table_names)
    return source_dir


def _load_table(
    spark: SparkSession, data_dir: str, name: str, at: str | None
) -> DataFrame:
    feed_path = f"{restore_source_files(spark, data_dir, name)}/{FEEDS[name]}"
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)
    load_lines(
        warehouse,
        name,
        read_lines(spark, feed_path, LINE_END),
        make_ingest_batch(data_dir, "files"),
    )
    return warehouse.read(name)


def load_sales_file(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Load the source sales files into a typed table, one row per line, and return it."""
    return _load_table(spark, data_dir, SALES, at)


def load_features_file(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Load the source feature files into a typed table, one row per line, and return it."""
    return _load_table(spark, data_dir, FEATURES, at)


def load_stores_file(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Load the source store list into a typed table, one row per line, and return it."""
    return _load_table(spark, data_dir, STORES, at)


def append_within_widths(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Append untruncated rows to each core table and return stored and quarantined row counts."""
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)

    def append_and_summarize(name: str) -> DataFrame:
        if name == ACCOUNTS:
            incoming_df = requested_accounts(
                read_table(spark, data_dir, ACCOUNT_REQUESTS)
            )
        else:
            lines_df = read_table(spark, data_dir, RAW_LINE_TABLES[name])
            incoming_df = parse_lines(lines_df, SCHEMAS[name], cut=False)
        combined_df = read_table(spark, data_dir, name).unionByName(incoming_df)
        append_rows(
            warehouse, name, combined_df, make_ingest_batch(data_dir, "typed rows")
        )

        stored_df = warehouse.read(name)
        quarantined_df = warehouse.read(get_quarantine_table_name(name))
        text_col = F.concat_ws(
            "", *(column for column in stored_df.columns if column in TEXT_WIDTHS)
        )
        return stored_df.agg(
            F.count("*").alias("rows"), F.sum(F.length(text_col)).alias("length")
        ).select(
            F.lit(name).alias("table_name"),
            F.col("rows").alias("stored_rows"),
            quarantined_df.agg(F.count("*")).scalar().alias("refused_rows"),
            F.zeroifnull("length").alias("text_length"),
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, append_and_summarize, CORE_TABLES)
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the features, sales and stores tables as a single row."""
    return row_counts({name: read_table(spark, data_dir, name) for name in FEEDS})


def export_sales_delimited(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the sales as comma-delimited text, and return the rows read back."""
    return export_delimited(
        sales(spark, data_dir), location or make_scratch_path(spark, "export")
    )


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total sales after each stage: load, append, reopen and reload."""
    stage_metrics = []

    def record_metrics(stage: str, warehouse: Warehouse) -> None:
        totals_df = warehouse.read(SALES).agg(
            F.count("*"), cents_to_rounded_amount(F.sum(to_cents()))
        )
        stage_metrics.append((stage, *totals_df.first()))

    initial_warehouse = prepare_working_warehouse(spark, data_dir, SALES)
    record_metrics("loaded", initial_warehouse)
    load_lines(initial_warehouse, SALES, read_table(spark, data_dir, SALES_LINES))
    record_metrics("appended", initial_warehouse)
    reopened_warehouse = Warehouse.open(spark, initial_warehouse.location)
    record_metrics("reopened", reopened_warehouse)
    reload_table(reopened_warehouse, SALES, sales(spark, data_dir))
    record_metrics("reloaded", reopened_warehouse)
    return create_small_df(
        spark, stage_metrics, "stage string, row_count bigint, total_sales double"
    )


def publish_reports_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the three source feeds, publish all reports and return the fuel lift report."""
    input_dir = restore_source_files(spark, data_dir, *FEEDS)
    output_dir = output_dir or make_scratch_path(spark, "warehouse")
    return publish_from_files(spark, input_dir, output_dir, LINE_END).read(
        "fuel_lift_by_store"
    )


def read_pending_inputs(warehouse: Warehouse, input_dir: str) -> CloseInputs:
    """Read any pending raw lines, entries and corrections from ``input_dir``.

    Source text files are ingested into the warehouse first. If there are none, fall back to the
    directory's archived raw line tables. Missing tables are treated as empty.
    """
    spark = warehouse.spark
    file_names = Folder(warehouse.spark, input_dir).names()
    if not file_names:
        raise FileNotFoundError(f"Nothing has arrived in {input_dir}")

    def read_or_empty(name: str) -> DataFrame:
        if f"{name}.parquet" in file_names:
            return read_table(spark, input_dir, name)
        return create_small_df(spark, [], SCHEMAS[name])

    if any(list_feed_paths(spark, input_dir).values()):
        ingest_delivery(warehouse, input_dir)
        line_dfs = [delivered_lines(warehouse, name) for name in RAW_LINE_TABLES]
    else:
        line_dfs = [read_or_empty(name) for name in RAW_LINE_TABLES.values()]
    return CloseInputs(*line_dfs, read_or_empty(ENTRIES), read_or_empty(CORRECTIONS))


def weekly_close(
    spark: SparkSession,
    data_dir: str,
    at: str | None = None,
    max_defect_share: float = MAX_DEFECT_SHARE,
) -> DataFrame:
    """Run the weekly close on a copy of the historical data and return its run record."""
    warehouse = prepare_working_warehouse(
        spark, data_dir, SALES, FEATURES, STORES, at=at
    )
    pending_inputs = read_pending_inputs(warehouse, data_dir)
    return close_week(warehouse, str(data_dir), pending_inputs, max_defect_share)
