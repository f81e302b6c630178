"""Tests for ad hoc analyst SQL: query execution, validation and read-only enforcement."""

import json

import pytest

from tests.support import make_dataframe, collect_rows, run_sql
from tillbook.jobs.adhoc import (
    MAX_DISPLAY_ROWS,
    QueryRefusedError,
    create_analyst_session,
    read_result,
    run_queries,
    run_query,
    create_warehouse_session,
)
from tillbook.jobs.load import reload_table
from tillbook.plans.adhoc import adhoc_select_batch
from tillbook.schemas import ACCOUNTS, ADHOC_QUERIES, SALES, STORES

STORE_ROWS = [(1, "A", 10), (2, "drop; insert", 0)]


@pytest.fixture(scope="module")
def stores_dir(spark, tmp_path_factory):
    table_dir = str(tmp_path_factory.mktemp("adhoc") / STORES)
    make_dataframe(spark, STORES, STORE_ROWS).write.parquet(table_dir)
    return table_dir


@pytest.fixture(scope="module")
def session(spark, stores_dir):
    session = create_analyst_session(spark)
    session.read.parquet(stores_dir).createTempView(STORES)
    return session


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ("select STORE from Stores where store_size > 0;", [(1,)]),
        ("/* why */ SELECT count(*) FROM stores; -- and; more", [(2,)]),
        ("WITH s AS (SELECT * FROM stores)\nSELECT max(store) FROM s -- last", [(2,)]),
        ("SELECT store FROM stores WHERE store_type = 'drop; insert'", [(2,)]),
        ("SELECT '${env:HOME}'", [("${env:HOME}",)]),
        ("""SELECT length('"class":"a.ScriptTransformation"')""", [(32,)]),
    ],
)
def test_runs_single_read_only_query(session, text, rows):
    assert collect_rows(run_query(session, text)) == rows


@pytest.mark.parametrize(
    "text",
    [
        " ",
        "-- only a comment",
        "SELECT (1",
        "SELECT 1) UNION (SELECT 2",
        "SELECT profit FROM stores",
        "SELECT * FROM loading_docks",
        "SELECT 1; DROP VIEW stores",
        "DROP VIEW stores",
        "CREATE TABLE copied AS SELECT * FROM stores",
        "INSERT OVERWRITE stores VALUES (3, 'C', 3)",
        "WITH s AS (SELECT * FROM stores) INSERT INTO stores SELECT * FROM s",
        "FROM stores INSERT INTO stores SELECT *",
        "EXECUTE IMMEDIATE 'DROP VIEW stores'",
        "BEGIN DROP VIEW stores; END",
        "SET spark.sql.runSQLOnFiles = true",
        "RESET",
        "SELECT * FROM parquet.`{folder}`",
        "SELECT TRANSFORM(store) USING 'cat' FROM stores",
        "SELECT * FROM stores WHERE '' IN (SELECT reflect('java.util.UUID', 'randomUUID'))",
        "WITH s AS (SELECT try_reflect('java.util.UUID', 'randomUUID')) SELECT * FROM s",
    ],
)
def test_rejects_invalid_or_unsafe_sql_without_side_effects(session, stores_dir, text):
    with pytest.raises(QueryRefusedError):
        run_query(session, text.format(folder=stores_dir))
    assert collect_rows(session.sql("SHOW TABLES").select("tableName")) == [(STORES,)]
    assert sorted(collect_rows(session.read.parquet(stores_dir))) == STORE_ROWS


def test_bound_parameters_prevent_sql_injection(session):
    sql = "SELECT store FROM stores WHERE store_type = :wanted"
    assert collect_rows(run_query(session, sql, {"wanted": "A"})) == [(1,)]
    assert collect_rows(run_query(session, sql, {"wanted": "A' OR true --"})) == []


def test_analyst_session_hides_credentials_and_isolates_views(spark, warehouse):
    # The credential is a dummy test value.
    reload_table(
        warehouse, ACCOUNTS, make_dataframe(spark, ACCOUNTS, [("ann", "made-up", True)])
    )
    assert collect_rows(
        run_query(create_warehouse_session(warehouse), "TABLE accounts")
    ) == [("ann", True)]
    assert not spark.catalog.tableExists(ACCOUNTS)


def test_saved_queries_can_use_legacy_names(spark, warehouse):
    reload_table(warehouse, STORES, make_dataframe(spark, STORES, STORE_ROWS))
    sql = "select Store, Size from storedata where Type = 'A'"
    assert collect_rows(run_query(create_warehouse_session(warehouse), sql)) == [
        (1, 10)
    ]


def test_batch_continues_after_failures_and_writes_untruncated_rows(
    spark, session, tmp_path
):
    statements = [
        "SELECT 1 / store_size FROM stores",
        "SELECT repeat('x', 5000) AS a, NULL AS b, INTERVAL 1 DAY AS `c d`",
        "DROP VIEW stores",
        "SELECT id, id FROM range(3000)",
        "SELECT * FROM stores WHERE false",
    ]
    queries_df = make_dataframe(spark, ADHOC_QUERIES, enumerate(statements))
    outcomes = collect_rows(run_queries(session, queries_df, str(tmp_path)))
    assert [
        (succeeded, row_count, bool(message))
        for _, succeeded, row_count, message in sorted(outcomes)
    ] == [
        (False, None, True),
        (True, 1, False),
        (False, None, True),
        (True, MAX_DISPLAY_ROWS, False),
        (True, 0, False),
    ]
    result_row = json.loads(read_result(spark, str(tmp_path), 1).first().row)
    assert (result_row["a"], result_row["b"]) == ("x" * 5000, None)


def test_error_beyond_display_limit_fails_query(spark, session, tmp_path):
    statements = [
        "SELECT id, 1 / (id - 9000) FROM range(0, 10000, 1, 2)",
        "SELECT id FROM range(0, 10000, 1, 4) ORDER BY id DESC",
    ]
    outcomes_df = run_queries(
        session,
        make_dataframe(spark, ADHOC_QUERIES, enumerate(statements)),
        str(tmp_path),
    )
    (_, succeeded, row_count, message), second_outcome = sorted(
        collect_rows(outcomes_df)
    )
    assert (succeeded, row_count, second_outcome) == (
        False,
        None,
        (1, True, MAX_DISPLAY_ROWS, None),
    )
    assert "DIVIDE_BY_ZERO" in message
    displayed_ids = [
        json.loads(row)["id"]
        for (row,) in collect_rows(read_result(spark, str(tmp_path), 1))
    ]
    assert displayed_ids == list(range(9999, 7999, -1))


def test_period_filter_prunes_partitions(spark, warehouse):
    rows = [(1, 1, "08/01/2021", 1.0, False), (1, 1, "05/03/2021", 2.0, False)]
    reload_table(warehouse, SALES, make_dataframe(spark, SALES, rows))
    sql = "SELECT weekly_sales FROM dept_sales_by_period WHERE period > 202102"
    march_df = run_query(create_warehouse_session(warehouse), sql)
    assert collect_rows(march_df) == [(2.0,)] and len(march_df.inputFiles()) == 1


def test_sample_batch_row_counts_match_duckdb(spark, small_dir):
    sql_by_id = dict(collect_rows(run_sql(small_dir, "SELECT * FROM adhoc_queries")))
    outcomes = collect_rows(adhoc_select_batch(spark, small_dir))
    assert sorted(query_id for query_id, *_ in outcomes) == sorted(sql_by_id)
    assert {succeeded for _, succeeded, *_ in outcomes} == {True, False}
    for query_id, succeeded, row_count, _ in outcomes:
        if succeeded:
            assert row_count == min(
                MAX_DISPLAY_ROWS, run_sql(small_dir, sql_by_id[query_id]).num_rows
            )
