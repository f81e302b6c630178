"""Load input files into the warehouse and run full rebuilds."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.widths import overlong_column, enforce_column_widths
from tillbook.jobs.reset import drop_derived_tables
from tillbook.schemas import ACCOUNTS, FEATURES, SALES, SCHEMAS, STORES, TEXT_WIDTHS
from tillbook.session import run_concurrently, run_actions_concurrently, create_small_df
from tillbook.sources.delimited import parse_lines, read_lines
from tillbook.sources.folders import Folder
from tillbook.sources.tables import Batch
from tillbook.sources.warehouse import CORE_TABLES, Warehouse

# File or directory name prefix of each table's feed in the input directory.
FEEDS = {FEATURES: "features", SALES: "sales", STORES: "stores"}

COUNT_NAMES = {
    FEATURES: "feature_count",
    SALES: "sale_count",
    STORES: "store_count",
    ACCOUNTS: "account_count",
}


class OverlongTextError(ValueError):
    """Raised when a string exceeds its column's maximum width."""


@dataclass(frozen=True)
class Administrator:
    """The initial account of a rebuilt warehouse. The credential is excluded from ``repr``."""

    login: str
    credential: str = field(repr=False)

    def __post_init__(self):
        for name, value in vars(self).items():
            if len(value.rstrip(" ")) > TEXT_WIDTHS[name]:
                raise OverlongTextError(
                    f"The {name} has more than {TEXT_WIDTHS[name]} characters"
                )


def list_feed_paths(spark: SparkSession, input_dir: str) -> dict[str, list[str]]:
    """Return the ``features*``, ``sales*`` and ``stores*`` input paths, keyed by table name."""
    folder = Folder(spark, input_dir)
    entries = [entry for entry in folder.names() if not entry.endswith(".parquet")]
    return {
        name: [
            folder.literal_path(entry) for entry in entries if entry.startswith(prefix)
        ]
        for name, prefix in FEEDS.items()
    }


def read_feeds(
    spark: SparkSession, input_dir: str, line_end: str | None = None
) -> dict[str, DataFrame]:
    """Read the raw lines of each feed, keyed by table name. All three feeds are required."""
    feeds = {}
    for name, paths in list_feed_paths(spark, input_dir).items():
        if not paths:
            raise FileNotFoundError(
                f"No name in {input_dir} begins with {FEEDS[name]!r}"
            )
        feeds[name] = read_lines(spark, paths, line_end)
    return feeds


def load_lines(
    warehouse: Warehouse, name: str, lines: DataFrame, batch: Batch | None = None
) -> None:
    """Parse lines and append them to a core table, creating the table if it does not exist."""
    warehouse.core_table(name).append(parse_lines(lines, SCHEMAS[name]), batch)


def get_quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for a core table's rejected rows."""
    return f"refused_{name}"


def append_rows(
    warehouse: Warehouse, name: str, df: DataFrame, batch: Batch | None = None
) -> None:
    """Append typed rows to a core table, quarantining rows that exceed a column width."""
    table = warehouse.core_table(name)
    run_actions_concurrently(
        warehouse.spark,
        lambda: table.append(df.filter(overlong_column(df).isNull()), batch),
        lambda: _quarantine_overlong_rows(warehouse, name, df, batch),
    )


def import_table(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Reload a core table from external data, quarantining rows that exceed a column width."""
    reload_table(
        warehouse, name, enforce_column_widths(df.filter(overlong_column(df).isNull()))
    )
    _quarantine_overlong_rows(warehouse, name, df)


def reload_table(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Overwrite a core table with a snapshot and drop its derived tables."""
    schema = SCHEMAS[name]
    drop_derived_tables(warehouse, [name])
    warehouse.table(name).overwrite(
        df.select(schema.names).to(schema), CORE_TABLES[name]
    )


def _quarantine_overlong_rows(
    warehouse: Warehouse, name: str, df: DataFrame, batch: Batch | None = None
) -> None:
    flagged_df = df.select(
        *SCHEMAS[name].names, overlong_column(df).alias("overlong_column")
    )
    rejected_df = flagged_df.filter(known("overlong_column")).drop("credential")
    warehouse.ensure(get_quarantine_table_name(name), rejected_df.schema).append(
        rejected_df, batch
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return a single row with one count column per given core table, computed in one job."""
    tagged_dfs = (df.select(F.lit(name).alias("table")) for name, df in tables.items())
    counts = [
        F.count_if(F.col("table") == name).alias(COUNT_NAMES[name]) for name in tables
    ]
    return reduce(DataFrame.union, tagged_dfs).agg(*counts)


def count_table_rows(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each given warehouse table."""
    return count_dataframe_rows(
        warehouse.spark, {name: warehouse.read(name) for name in names}
    )


def count_dataframe_rows(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each DataFrame, computed in one job."""
    zeros_df = create_small_df(
        spark, [(name, 0) for name in tables], "name string, rows bigint"
    )
    tagged_dfs = (df.select(F.lit(name), F.lit(1)) for name, df in tables.items())
    union_df = reduce(DataFrame.union, tagged_dfs, zeros_df)
    return union_df.groupBy("name").agg(F.sum("rows").alias("row_count"))


def rebuild_tables(
    warehouse: Warehouse,
    feeds: dict[str, DataFrame],
    administrator: Administrator | None = None,
) -> DataFrame:
    """Drop, recreate and load each feed's table, and return the stored row counts.

    If ``administrator`` is given, the accounts table is also rebuilt with that single row; there is
    no default account. Tables derived from the rebuilt tables are dropped. Every run starts by
    dropping the tables, so an interrupted run is safe to retry.
    """
    table_dfs = {
        name: parse_lines(lines, SCHEMAS[name]) for name, lines in feeds.items()
    }
    if administrator is not None:
        # Pass the credential as data: a literal would leak into query plans and event logs.
        account = (administrator.login, administrator.credential, True)
        table_dfs[ACCOUNTS] = create_small_df(
            warehouse.spark, [account], SCHEMAS[ACCOUNTS]
        )

    def rebuild_table(name: str) -> None:
        warehouse.table(name).drop(if_present=True)
        warehouse.core_table(name).append(table_dfs[name])

    drop_derived_tables(warehouse, table_dfs)
    run_concurrently(warehouse.spark, rebuild_table, table_dfs)
    return row_counts({name: warehouse.read(name) for name in table_dfs})
