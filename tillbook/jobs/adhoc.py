"""Read-only ad hoc SQL for analysts.

Input is validated as a single query by Spark's parser, never by keyword matching.
"""

import re
from collections.abc import Mapping
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import ACCOUNTS, FEATURES, SALES, STORES
from tillbook.session import run_concurrently, create_small_df
from tillbook.sources.layouts import PARTITION_COLUMN
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 2000

# Legacy table and column names that saved queries may still use.
_LEGACY_TABLE_NAMES = {
    FEATURES: "featuredata",
    SALES: "saledata",
    STORES: "storedata",
    ACCOUNTS: "logindata",
}
_LEGACY_COLUMN_NAMES = {
    "week_date": "date",
    "is_holiday": "isholiday",
    "store_type": "type",
    "store_size": "size",
    "is_admin": "isadmin",
}

_RESTRICTED_SESSION_CONF = {
    "spark.sql.caseSensitive": "false",
    # Prevent queries from reading arbitrary files by path or environment variables via ${env:...}.
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}

# Plan nodes that let a query run a shell command or a Java method.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection)"'
)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)


class QueryRefusedError(ValueError):
    """Raised before execution if the SQL is invalid or is not exactly one read-only query."""


def create_analyst_session(spark: SparkSession) -> SparkSession:
    """Create a restricted session that inherits the caller's config but has its own temp views."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **_RESTRICTED_SESSION_CONF}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def create_warehouse_session(warehouse: Warehouse) -> SparkSession:
    """Create an analyst session with a temp view per warehouse table, excluding credentials.

    ``dept_sales_by_period`` and ``store_features_by_period`` add a ``period`` column, such as
    202306. Filtering on it prunes the scan to the matching monthly partitions.
    """
    session = create_analyst_session(warehouse.spark)
    analyst_warehouse = Warehouse(session, warehouse.location)
    for name in analyst_warehouse.table_names():
        df = analyst_warehouse.read(name).drop("credential")
        df.createOrReplaceTempView(name)
        if name in _LEGACY_TABLE_NAMES:
            legacy_df = df.withColumnsRenamed(_LEGACY_COLUMN_NAMES)
            legacy_df.createOrReplaceTempView(_LEGACY_TABLE_NAMES[name])
    for name in (SALES, FEATURES):
        table = analyst_warehouse.table(name)
        if partitions := [
            table.read([p]).withColumn(PARTITION_COLUMN, F.lit(p))
            for p in table.periods()
        ]:
            reduce(DataFrame.union, partitions).createOrReplaceTempView(
                f"{name}_by_{PARTITION_COLUMN}"
            )
    return session


def run_query(
    session: SparkSession, sql: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Validate a query and return its full result, binding ``args`` to ``:name`` parameters."""
    if not sql.strip():
        raise QueryRefusedError("The text is empty")
    try:
        # DESCRIBE QUERY accepts only a single query and does not execute it.
        session.sql(f"DESCRIBE QUERY {sql}", args)
        result = session.sql(sql, args)
    except _SPARK_ERRORS as error:
        raise QueryRefusedError(
            f"Not a valid read-only query: {_summarize_error(error)}"
        ) from error
    if _EXTERNAL_CODE_PATTERN.search(result._jdf.queryExecution().analyzed().toJSON()):
        raise QueryRefusedError("A query may not run scripts or Java methods")
    return result


def run_queries(
    session: SparkSession, queries: DataFrame, results_dir: str
) -> DataFrame:
    """Run each (``query_id``, ``query_text``) row and return one status row per query.

    Each query is fully evaluated, so an error in any row fails it. The executors write the first
    ``MAX_DISPLAY_ROWS`` result rows directly to storage for ``read_result``. A query that fails
    during validation or execution does not affect the others.
    """

    def try_run_query(query: Row) -> tuple:
        result_table = _get_result_table(session, results_dir, query.query_id)
        try:
            result_table.overwrite(
                _evaluate_and_preview(run_query(session, query.query_text or ""))
            )
        except (QueryRefusedError, *_SPARK_ERRORS) as error:
            result_table.drop(if_present=True)
            return query.query_id, False, None, _summarize_error(error)
        return query.query_id, True, result_table.read().count(), None

    query_rows = queries.select("query_id", "query_text").toLocalIterator()
    statuses = run_concurrently(session, try_run_query, query_rows)
    schema = "query_id bigint, succeeded boolean, shown_rows bigint, message string"
    return create_small_df(queries.sparkSession, statuses, schema)


def read_result(spark: SparkSession, results_dir: str, query_id: int) -> DataFrame:
    """Read a query result saved by ``run_queries``, as JSON objects in the ``row`` column."""
    return _get_result_table(spark, results_dir, query_id).read()


def _evaluate_and_preview(result: DataFrame) -> DataFrame:
    """Fully evaluate a result and return its first rows as JSON objects.

    JSON lets any result be stored, even one with duplicate column names. A limit would end the
    query early, so each task reads its whole partition and keeps up to ``MAX_DISPLAY_ROWS`` rows.
    """
    json_df = result.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"),
        F.monotonically_increasing_id().alias("place"),
    )
    # The low 33 bits of the ID are the row index within the partition. The length check forces
    # Spark to evaluate the rows that are filtered out.
    in_preview = F.when(
        F.octet_length("row") > 0, F.col("place") % 2**33 < MAX_DISPLAY_ROWS
    )
    return (
        materialize(json_df.filter(in_preview))
        .orderBy("place")
        .limit(MAX_DISPLAY_ROWS)
        .select("row")
    )


def _get_result_table(spark: SparkSession, results_dir: str, query_id: int) -> Table:
    return Table(spark, f"{results_dir}/query_{query_id:d}")


def _summarize_error(error: Exception) -> str:
    """Return an error's first line without the position, which the DESCRIBE QUERY prefix shifts."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return re.split("\n| SQLSTATE", message.strip())[0] or type(error).__name__
