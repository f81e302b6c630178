"""Streaming ingestion of sales from delivered files and manual entries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs.entries import ingest_entries
from tillbook.operators.entries import accepted_entries, validate_entries
from tillbook.schemas import SALES, SCHEMAS
from tillbook.sources.delimited import parse_lines
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import start_stream


def _get_target_table(warehouse: Warehouse, name: str, df: DataFrame) -> Table:
    return (
        warehouse.core_table(SALES)
        if name == SALES
        else warehouse.ensure(name, df.schema)
    )


def start_file_load(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None, into: str = SALES
) -> StreamingQuery:
    """Start a stream that parses each raw line into one sales row and appends it to ``into``.

    Target tables other than the sales table also store each row's ``file_name``.
    """
    sales_df = parse_lines(lines, SCHEMAS[SALES], keep=["file_name"])
    table = _get_target_table(warehouse, into, sales_df)
    return start_stream(
        warehouse, f"files_to_{into}", table, sales_df, table.append, every
    )


def start_entry_ingest(
    warehouse: Warehouse,
    entries: DataFrame,
    every: str | None = None,
    into: str = SALES,
) -> StreamingQuery:
    """Start a stream that appends valid entries to ``into`` and quarantines invalid ones.

    Each entry is written to exactly one of the two tables. Target tables other than the sales table
    also store each row's ``entry_id``.
    """
    table = _get_target_table(
        warehouse, into, accepted_entries(validate_entries(entries))
    )
    ingest_batch = partial(ingest_entries, warehouse, into=table)
    return start_stream(
        warehouse, f"entries_to_{into}", table, entries, ingest_batch, every
    )
