"""Single-table maintenance operations: create, read, append, export and drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.load import FEEDS, load_lines, count_dataframe_rows
from tillbook.jobs.upkeep import export_delimited, purge_unlisted_stores
from tillbook.operators.entries import accepted_entries, validate_entries
from tillbook.plans.inputs import features, stores, prepare_working_warehouse
from tillbook.plans.loads import restore_source_files
from tillbook.schemas import ACCOUNTS, ENTRIES, FEATURES, SALES, STORES
from tillbook.session import run_concurrently
from tillbook.sources.catalog import create_table, insert_rows, create_unique_database
from tillbook.sources.datasets import read_table
from tillbook.sources.delimited import LINE_END, read_lines
from tillbook.sources.scratch import make_scratch_path


def _copy_to_catalog(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Copy core tables to a new catalog database, skipping overlong rows, and return its name."""
    database = create_unique_database(spark)

    def copy_table(table_name: str) -> None:
        create_table(spark, database, table_name)
        insert_rows(database, table_name, read_table(spark, data_dir, table_name))

    run_concurrently(spark, copy_table, table_names)
    return database


def create_store_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a typed stores table, and return each column's type and non-null count."""
    table_name = f"{_copy_to_catalog(spark, data_dir, STORES)}.{STORES}"
    stores_df = spark.table(table_name)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("filled_rows"),
        )
        for name, data_type, _ in spark.sql(f"DESCRIBE TABLE {table_name}").collect()
    ]
    return stores_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def stored_store_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stores table to the Spark catalog and read it back by name."""
    return spark.table(f"{_copy_to_catalog(spark, data_dir, STORES)}.{STORES}")


def drop_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a copy of the accounts table and its files; return the remaining tables' row counts."""
    database = _copy_to_catalog(spark, data_dir, FEATURES, STORES, ACCOUNTS)
    spark.sql(f"DROP TABLE {database}.{ACCOUNTS}")
    remaining_tables = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    return count_dataframe_rows(
        spark, {name: spark.table(f"{database}.{name}") for name in remaining_tables}
    )


def append_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted entries to the sales table without deduplicating, and return the table."""
    table = prepare_working_warehouse(spark, data_dir, SALES).table(SALES)
    table.append(
        accepted_entries(validate_entries(read_table(spark, data_dir, ENTRIES)))
    )
    return table.read()


def features_with_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source files to the features table without merging, and return the table."""
    source_path = f"{restore_source_files(spark, data_dir, FEATURES)}/{FEEDS[FEATURES]}"
    warehouse = prepare_working_warehouse(spark, data_dir, FEATURES)
    load_lines(warehouse, FEATURES, read_lines(spark, source_path, LINE_END))
    return warehouse.read(FEATURES)


def features_of_listed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete feature rows for stores missing from the stores table, and return the remaining rows."""
    table = prepare_working_warehouse(spark, data_dir, FEATURES).table(FEATURES)
    purge_unlisted_stores(table, stores(spark, data_dir))
    return table.read()


def export_features_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features as comma-delimited text, and return the rows read back."""
    return export_delimited(
        features(spark, data_dir), make_scratch_path(spark, "export")
    )
