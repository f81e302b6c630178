"""Table maintenance: upserts and deletes by key, compaction and export."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.operators.joins import fits_broadcast
from tillbook.operators.merges import without_keys
from tillbook.operators.performance import control_totals
from tillbook.operators.stores import unlisted_stores
from tillbook.session import create_small_df
from tillbook.sources.delimited import read_export, write_export
from tillbook.sources.layouts import UNDATED_PARTITION, Layout
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Batch, Table


def replace_by_key(
    table: Table,
    keys: DataFrame,
    updates_df: DataFrame | None,
    batch: Batch | None = None,
    verify: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Atomically delete all rows matching the distinct ``keys`` and insert ``updates_df``.

    Only affected partitions are rewritten. Retained rows are copied to new files without a shuffle,
    except for the few that ``join_sparse`` has to look up.
    """
    if table.has_taken(batch):
        return
    affected_df = keys
    if "week_date" not in keys.columns and fits_broadcast(keys):
        # These keys do not identify their partitions. A lookup is far cheaper than a full rewrite.
        affected_df = table.read().join(F.broadcast(keys), keys.columns, "left_semi")
    delete = partial(without_keys, keys=keys)
    partitions = table.periods_of(affected_df)
    table.rewrite(
        delete, partitions, batch, adding=updates_df, regroup=False, verify=verify
    )


def delete_by_key(table: Table, keys: DataFrame) -> None:
    """Delete all rows that match a row of ``keys``. Unmatched keys are ignored."""
    keys = materialize(keys.filter(known(*keys.columns)).distinct())
    if not keys.isEmpty():
        replace_by_key(table, keys, None)


def purge_unlisted_stores(table: Table, stores: DataFrame) -> None:
    """Delete rows whose store is missing from the store list. Rows with a null store are kept."""
    delete_by_key(table, unlisted_stores(table.read(), stores))


def compact_by_year(table: Table) -> DataFrame:
    """Compact a sales table into year partitions and return each year's totals and file count."""
    table.compact(Layout.YEAR)
    file_counts = create_small_df(
        table.spark, table.file_counts().items(), "year int, file_count bigint"
    )
    totals = control_totals(
        table.read().withColumn("year", Layout.YEAR.period()), "year"
    )
    sales_year = F.nullif("year", F.lit(UNDATED_PARTITION)).alias("sales_year")
    return totals.join(file_counts, "year").select(sales_year, "*").drop("year")


def export_delimited(df: DataFrame, output_dir: str) -> DataFrame:
    """Export a DataFrame as comma-delimited text, then read the export back and return it."""
    write_export(df, output_dir)
    return read_export(df.sparkSession, output_dir, df.schema)
