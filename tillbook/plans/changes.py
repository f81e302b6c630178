"""Updates to the sales and features tables, each applied to a working copy."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import curate, restatements, totals
from tillbook.jobs.corrections import apply_corrections
from tillbook.jobs.entries import ingest_entries
from tillbook.jobs.upkeep import purge_unlisted_stores
from tillbook.operators.entries import accepted_entries, validate_entries
from tillbook.operators.forecast import next_week
from tillbook.operators.weeks import week_totals
from tillbook.plans.inputs import (
    make_ingest_batch,
    sales,
    stores,
    prepare_working_warehouse,
)
from tillbook.schemas import (
    CORRECTIONS,
    ENTRIES,
    FEATURES,
    FEATURES_LINES,
    SALES,
    SCHEMAS,
)
from tillbook.sources.datasets import read_table


def ingest_sales_lines(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Append valid manual entries to the sales table and return each entry's validation result."""
    warehouse = prepare_working_warehouse(spark, data_dir, SALES, at=at)
    entries_df = read_table(spark, data_dir, ENTRIES)
    validated_df = ingest_entries(
        warehouse, entries_df, make_ingest_batch(data_dir, ENTRIES)
    )
    return validated_df.select("entry_id", "accepted", *SCHEMAS[SALES].names, "reason")


def forecast_after_entries(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Ingest the manual entries, then forecast next week's sales for each store."""
    warehouse = prepare_working_warehouse(spark, data_dir, SALES, at=at)
    ingest_entries(
        warehouse,
        read_table(spark, data_dir, ENTRIES),
        make_ingest_batch(data_dir, ENTRIES),
    )
    forecasts_df = next_week(week_totals(warehouse.read(SALES)))
    return forecasts_df.select("store", "this_week", "next_week_sales")


def refresh_weekly_totals(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Merge accepted entries into the store-week totals table and return the updated totals."""
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)
    if not warehouse.table(totals.WEEK_TOTALS).exists():
        totals.build_totals(warehouse, sales(spark, data_dir))
    accepted_df = accepted_entries(
        validate_entries(read_table(spark, data_dir, ENTRIES))
    )
    totals.add_to_totals(warehouse, accepted_df, make_ingest_batch(data_dir, ENTRIES))
    return totals.read_totals(warehouse)


def apply_sales_corrections(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Apply corrections as upserts and deletes by key, and return the updated sales table."""
    warehouse = prepare_working_warehouse(spark, data_dir, SALES, at=at)
    apply_corrections(warehouse, read_table(spark, data_dir, CORRECTIONS))
    return warehouse.read(SALES)


def merge_features_file(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Upsert rows from the source feature files and return the updated features table."""
    warehouse = prepare_working_warehouse(spark, data_dir, FEATURES, at=at)
    restatements.merge_features(warehouse, read_table(spark, data_dir, FEATURES_LINES))
    return warehouse.read(FEATURES)


def delete_unlisted_store_sales(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Delete sales for stores missing from the stores table and return the remaining rows."""
    table = prepare_working_warehouse(spark, data_dir, SALES, at=at).table(SALES)
    purge_unlisted_stores(table, stores(spark, data_dir))
    return table.read()


def clean_sales_table(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Write and return deduplicated sales, aggregated to one row per store, department and week."""
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)
    curate.write_clean_sales(warehouse, sales(spark, data_dir))
    return warehouse.read(curate.CLEAN_SALES)


def sales_version_history(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Write and return the sales history: each original value plus one version per correction."""
    warehouse = prepare_working_warehouse(spark, data_dir, at=at)
    corrections_df = read_table(spark, data_dir, CORRECTIONS)
    curate.write_sales_history(warehouse, sales(spark, data_dir), corrections_df)
    return warehouse.read(curate.SALES_HISTORY)
