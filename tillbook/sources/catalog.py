"""Create and load the core tables in the Spark catalog, for teams that work in SQL."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.widths import overlong_column
from tillbook.schemas import SCHEMAS, TEXT_WIDTHS
from tillbook.sources.layouts import PARTITION_COLUMN, Layout
from tillbook.sources.scratch import make_scratch_path
from tillbook.sources.warehouse import CORE_TABLES


def create_unique_database(spark: SparkSession) -> str:
    """Create a uniquely named database in the shared scratch directory and return its name."""
    database = f"tillbook_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{folder}}",
        folder=make_scratch_path(spark, "database"),
    )
    return database


def create_table(
    spark: SparkSession, database: str, table_name: str, if_absent: bool = False
) -> str:
    """Create an empty core table and return its qualified name.

    Spark enforces the varchar length limits. Tables that grow over time are partitioned by
    ``period``, the month as an integer such as 202306, to enable partition pruning.
    """
    varchar_types = {
        column: f"varchar({width})" for column, width in TEXT_WIDTHS.items()
    }
    column_defs = (
        f"{c.name} {varchar_types.get(c.name, c.dataType.simpleString())}"
        for c in SCHEMAS[table_name]
    )
    partition_clause = (
        ""
        if CORE_TABLES[table_name] is Layout.FLAT
        else f"PARTITIONED BY ({PARTITION_COLUMN} int)"
    )
    spark.sql(
        f"CREATE TABLE {'IF NOT EXISTS' if if_absent else ''} IDENTIFIER(:table)"
        f" ({', '.join(column_defs)}) USING parquet {partition_clause}",
        {"table": (qualified_name := f"{database}.{table_name}")},
    )
    return qualified_name


def insert_rows(database: str, table_name: str, df: DataFrame) -> DataFrame:
    """Append the rows within a core table's varchar limits, and return the rejected rows."""
    df = df.select(SCHEMAS[table_name].names)
    within_limits = overlong_column(df).isNull()
    CORE_TABLES[table_name].grouped(df.filter(within_limits)).write.insertInto(
        f"{database}.{table_name}"
    )
    return df.filter(~within_limits)
