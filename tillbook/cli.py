"""The command line: one unattended command per job, for a scheduler or ``spark-submit``."""

import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.jobs import (
    accounts,
    adhoc,
    close,
    corrections,
    curate,
    entries,
    intake,
    load,
    publish,
    restatements,
    upkeep,
)
from tillbook.operators.entries import lines_to_entries
from tillbook.operators.factors import FACTORS
from tillbook.plans.catalog import discover_queries
from tillbook.plans.loads import read_pending_inputs
from tillbook.session import build_session
from tillbook.sources.datasets import read_table, read_tables, stream_table
from tillbook.sources.delimited import read_csv, read_lines, stream_lines, write_export
from tillbook.sources.layouts import Layout
from tillbook.sources.tables import Batch, TableMissingError, WriteConflictError
from tillbook.sources.warehouse import CORE_TABLES, Warehouse
from tillbook.streaming.corrections import start_correction_merge, start_daily_figures
from tillbook.streaming.ingest import start_entry_ingest, start_file_load
from tillbook.streaming.reports import (
    start_factor_lift,
    start_forecasts,
    start_store_averages,
)

# Read from the environment, because a command line is visible to every user of the machine.
CREDENTIAL_ENV_VAR = "TILLBOOK_ADMIN_CREDENTIAL"

_SIMPLE_STREAMS = {
    "entries": (start_entry_ingest, schemas.ENTRIES),
    "averages": (start_store_averages, schemas.SALES),
    "forecasts": (start_forecasts, schemas.SALES),
    "corrections": (start_correction_merge, schemas.CORRECTIONS),
    "daily-corrections": (start_daily_figures, schemas.CORRECTIONS),
}


class UsageError(ValueError):
    """The command cannot run as it was given."""


_USER_FACING_ERRORS = (
    UsageError,
    FileExistsError,
    FileNotFoundError,
    TableMissingError,
    WriteConflictError,
    load.OverlongTextError,
    adhoc.QueryRefusedError,
    close.CloseRefusedError,
)


def _show(rows: DataFrame) -> None:
    rows.show(adhoc.MAX_DISPLAY_ROWS, truncate=False)


def _list(spark: SparkSession, args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {query.__doc__}")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _reload(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the four core tables from delivered files, discarding what they held."""
    if CREDENTIAL_ENV_VAR not in os.environ:
        raise UsageError(f"Set {CREDENTIAL_ENV_VAR} to the administrator's credential")
    administrator = load.Administrator(args.admin, os.environ[CREDENTIAL_ENV_VAR])
    _show(
        load.rebuild_tables(
            warehouse, load.read_feeds(warehouse.spark, args.input), administrator
        )
    )


def _import(warehouse: Warehouse, args: Namespace) -> None:
    """Replace core tables by those in a folder of Parquet tables, setting overlong rows aside."""
    for name in args.tables:
        load.import_table(warehouse, name, read_table(warehouse.spark, args.data, name))


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Append comma-delimited files to a core table."""
    if args.quoted or args.header:
        rows = read_csv(
            warehouse.spark, args.path, schemas.SCHEMAS[args.table], args.header
        )
        load.append_rows(warehouse, args.table, rows, args.batch)
    else:
        load.load_lines(
            warehouse, args.table, read_lines(warehouse.spark, args.path), args.batch
        )


def _enter(warehouse: Warehouse, args: Namespace) -> None:
    """Append hand-typed sales entries, setting the bad ones aside."""
    if args.typed_by:
        typed = lines_to_entries(read_lines(warehouse.spark, args.data), args.typed_by)
    else:
        typed = read_table(warehouse.spark, args.data, schemas.ENTRIES)
    checked = entries.ingest_entries(warehouse, typed, args.batch)
    _show(checked.groupBy("accepted", "reason").count())


def _correct(warehouse: Warehouse, args: Namespace) -> None:
    """Merge corrections into the sales."""
    issued = read_table(warehouse.spark, args.data, schemas.CORRECTIONS)
    corrections.apply_corrections(warehouse, issued)


def _restate(warehouse: Warehouse, args: Namespace) -> None:
    """Merge delivered feature files, replacing the readings of the weeks they restate."""
    restatements.merge_features(
        warehouse, read_pending_inputs(warehouse, args.data).feature_lines
    )


def _intake(warehouse: Warehouse, args: Namespace) -> None:
    """Store the numbered lines of delivered text files, and count them by file."""
    lines = intake.ingest_delivery(warehouse, args.input)
    _show(lines.groupBy("feed", "file_name").count().orderBy("feed", "file_name"))


def _clean(warehouse: Warehouse, args: Namespace) -> None:
    """Store the sales with one row per store, department and week, quarantining unusable rows."""
    curate.write_clean_sales(warehouse, warehouse.read(schemas.SALES))


def _history(warehouse: Warehouse, args: Namespace) -> None:
    """Store every version of the sales in a folder of Parquet tables under its corrections."""
    inputs = read_tables(warehouse.spark, args.data, schemas.SALES, schemas.CORRECTIONS)
    curate.write_sales_history(warehouse, *inputs)


def _asof(warehouse: Warehouse, args: Namespace) -> None:
    """Show the sales figures that stood at a given time, from the stored history."""
    _show(curate.read_sales_as_of(warehouse, args.time))


def _accounts(warehouse: Warehouse, args: Namespace) -> None:
    """Apply the administrators' requests to add and delete accounts."""
    requests = read_table(warehouse.spark, args.data, schemas.ACCOUNT_REQUESTS)
    accounts.apply_requests(warehouse, requests, args.batch)


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the standard reports, after rebuilding the tables from --input if it is given."""
    if args.input:
        publish.publish_from_files(warehouse.spark, args.input, warehouse.location)
    else:
        publish.publish_reports(warehouse)
    _tables(warehouse, args)


def _close(warehouse: Warehouse, args: Namespace) -> None:
    """Take in the week's arrivals, validate, and republish the reports."""
    arrivals = read_pending_inputs(warehouse, args.data)
    _show(close.close_week(warehouse, args.close_id, arrivals, args.max_defect_share))


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Take up what has arrived in a folder since last time, or keep doing so with --every."""
    source = partial(stream_table, warehouse.spark, args.folder)
    if args.job == "files":
        query = start_file_load(
            warehouse, stream_lines(warehouse.spark, args.folder), args.every
        )
    elif args.job == "lift":
        sales = source(schemas.SALES)
        features = source(schemas.FEATURES)
        query = start_factor_lift(warehouse, sales, features, args.factor, args.every)
    else:
        start, table = _SIMPLE_STREAMS[args.job]
        query = start(warehouse, source(table), args.every)
    query.awaitTermination()


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run one read-only query over the warehouse's tables and reports."""
    _show(adhoc.run_query(adhoc.create_warehouse_session(warehouse), args.text))


def _tables(warehouse: Warehouse, args: Namespace) -> None:
    """List the warehouse's tables with their row counts."""
    _show(load.count_table_rows(warehouse, warehouse.table_names()).orderBy("name"))


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export a table as a folder of comma-delimited text."""
    write_export(warehouse.read(args.table), args.output)


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a table's small files."""
    warehouse.table(args.table).compact(args.layout)


def _purge(warehouse: Warehouse, args: Namespace) -> None:
    """Delete from a table the rows of stores that are missing from the store list."""
    upkeep.purge_unlisted_stores(
        warehouse.table(args.table), warehouse.read(schemas.STORES)
    )


def _unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that no table needs any more."""
    for folder in warehouse.unused_folders():
        print(folder)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillbook", description="Weekly retail sales on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> ArgumentParser:
        name = run.__name__.removeprefix("_")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for positional in positionals:
            added.add_argument(positional)
        return added

    def named_batch(added: ArgumentParser, required: bool = False) -> None:
        hint = "a name for this change; a rerun under the same name does not repeat it"
        added.add_argument("--batch", type=Batch, required=required, help=hint)

    command(_list)
    query = command(_query, "data")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--output", help="write all rows to this new folder instead of showing them"
    )

    command(_reload, "warehouse", "input").add_argument(
        "--admin", required=True, metavar="LOGIN"
    )
    command(_import, "warehouse", "data").add_argument(
        "tables", nargs="+", choices=CORE_TABLES
    )
    files = command(_load, "warehouse")
    files.add_argument("table", choices=CORE_TABLES)
    files.add_argument("path")
    files.add_argument(
        "--quoted", action="store_true", help="fields may be in double quotes"
    )
    files.add_argument(
        "--header", action="store_true", help="as --quoted, with a header line"
    )
    named_batch(files)
    enter = command(_enter, "warehouse", "data")
    enter.add_argument(
        "--typed-by", metavar="LOGIN", help="read data as this author's text file"
    )
    named_batch(enter)
    command(_correct, "warehouse", "data")
    command(_intake, "warehouse", "input")
    command(_restate, "warehouse", "data")
    named_batch(command(_accounts, "warehouse", "data"), required=True)

    command(_publish, "warehouse").add_argument("--input")
    closing = command(_close, "warehouse", "data", "close_id")
    closing.add_argument(
        "--max-defect-share", type=float, default=close.MAX_DEFECT_SHARE
    )
    stream = command(_stream, "warehouse", "folder")
    stream.add_argument("job", choices=["files", "lift", *_SIMPLE_STREAMS])
    stream.add_argument("--factor", choices=FACTORS, default="fuel_price")
    stream.add_argument("--every", help='an interval such as "5 minutes"')

    command(_clean, "warehouse")
    command(_history, "warehouse", "data")
    command(_asof, "warehouse").add_argument("time", type=datetime.fromisoformat)
    command(_sql, "warehouse", "text")
    command(_tables, "warehouse")
    command(_export, "warehouse", "table", "output")
    command(_compact, "warehouse", "table").add_argument(
        "--layout", type=Layout, choices=Layout
    )
    command(_purge, "warehouse", "table")
    command(_unused, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    spark = spark or build_session()
    try:
        args.run(
            Warehouse.open(spark, args.warehouse) if "warehouse" in args else spark,
            args,
        )
    except _USER_FACING_ERRORS as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    return 0
