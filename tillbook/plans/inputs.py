"""Shared inputs and setup helpers for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.load import reload_table
from tillbook.operators.weeks import STORE_DEPT, dated_totals, week_totals
from tillbook.schemas import FEATURES, SALES, STORES
from tillbook.session import run_concurrently
from tillbook.sources.datasets import read_table
from tillbook.sources.scratch import make_scratch_path
from tillbook.sources.tables import Batch
from tillbook.sources.warehouse import Warehouse


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales table."""
    return read_table(spark, data_dir, SALES)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features table."""
    return read_table(spark, data_dir, FEATURES)


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stores table."""
    return read_table(spark, data_dir, STORES)


def get_store_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals by store and raw ``week_date`` string."""
    return week_totals(sales(spark, data_dir))


def get_dept_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals by store, department and raw ``week_date`` string."""
    return week_totals(sales(spark, data_dir), STORE_DEPT)


def get_dated_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals by store and parsed date, excluding null stores and invalid dates."""
    return dated_totals(sales(spark, data_dir))


def make_ingest_batch(data_dir: str, source_name: str) -> Batch:
    """Build a deterministic batch identifier for a source so that ingestion is idempotent."""
    return Batch(f"{source_name} from {data_dir}")


def prepare_working_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str, at: str | None = None
) -> Warehouse:
    """Return a warehouse containing copies of the given core tables.

    ``at`` is the warehouse location and defaults to a new scratch path. Existing tables are not
    overwritten, so an interrupted job can resume from the same location.
    """
    warehouse = Warehouse(spark, at or make_scratch_path(spark, "warehouse"))

    def copy_if_missing(table_name: str) -> None:
        if not warehouse.table(table_name).exists():
            reload_table(warehouse, table_name, read_table(spark, data_dir, table_name))

    run_concurrently(spark, copy_if_missing, table_names)
    return warehouse
