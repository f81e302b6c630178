"""End-to-end CLI tests, from input files to query results."""

import pytest

from tests.support import assert_rows_equal, run_sql
from tillbook.cli import CREDENTIAL_ENV_VAR, main
from tillbook.jobs.curate import CLEAN_SALES
from tillbook.jobs.entries import REJECTED_ENTRIES
from tillbook.plans import accounts_sql, changes_sql, reports_sql
from tillbook.schemas import ACCOUNTS, FEATURES, SALES
from tillbook.streaming.reports import LIVE_FORECASTS


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv, status=0):
        assert main([str(argument) for argument in argv], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out.replace(" ", "")

    return run_command


def test_lists_queries_and_writes_query_output(spark, run, small_dir, tmp_path):
    assert "store_avg_sales" in run("list")
    run("query", small_dir, "store_avg_sales", "--output", tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(output_df, run_sql(small_dir, reports_sql.STORE_AVG_SALES))


def test_load_publish_and_export_end_to_end(run, warehouse, tmp_path, monkeypatch):
    files = {
        "sales.csv": "1,1,08/01/2021,10,false\n9,1,08/01/2021,1,false",
        "features.csv": "1,08/01/2021",
        "stores.csv": "1,A,100",
        "late.csv": "1,1,15/01/2021,30,true",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    location = warehouse.location
    assert CREDENTIAL_ENV_VAR in run(
        "reload", location, tmp_path, "--admin", "boss", status=1
    )
    # Dummy credential for testing.
    monkeypatch.setenv(CREDENTIAL_ENV_VAR, "made-up")
    assert "|1|2|1|1|" in run("reload", location, tmp_path, "--admin", "boss")
    for _ in range(2):
        run("load", location, SALES, tmp_path / "late.csv", "--batch", "late")
    run("compact", location, SALES, "--layout", "year")
    run("purge", location, SALES)
    assert "|dept_sales|2|" in run("publish", location)
    assert "|50.0|" in run(
        "sql", location, "SELECT next_week_sales FROM next_week_forecast"
    )
    assert "read-only" in run("sql", location, "DROP VIEW stores", status=1)
    assert "no table" in run("export", location, "docks", tmp_path / "out", status=1)
    run("export", location, "store_avg_sales", tmp_path / "out")
    assert [file.read_text() for file in tmp_path.glob("out/*.csv")] == ["1,20.0\n"]
    assert f"{SALES}/data/" in run("unused", location)


def test_update_and_stream_commands_read_from_data_dir(run, warehouse, awkward_dir):
    paths = warehouse.location, awkward_dir
    run("import", *paths, SALES, FEATURES, ACCOUNTS)
    run("correct", *paths)
    run("restate", *paths)
    run("accounts", *paths, "--batch", "monday")
    run("stream", *paths, "forecasts")
    for name, statement in {
        SALES: changes_sql.APPLY_SALES_CORRECTIONS,
        FEATURES: changes_sql.MERGE_FEATURES_FILE,
        ACCOUNTS: accounts_sql.REPLAY_ACCOUNT_REQUESTS,
        LIVE_FORECASTS: reports_sql.NEXT_WEEK_FORECAST,
    }.items():
        assert_rows_equal(warehouse.read(name), run_sql(awkward_dir, statement))
    assert "|true|NULL|" in run("enter", *paths)


def test_enter_ingests_entries_from_text_file(run, warehouse, tmp_path):
    (tmp_path / "typed.txt").write_text("7 2 05/02/2010 12.5 true\n7 2\n")
    run("enter", warehouse.location, tmp_path / "typed.txt", "--typed-by", "ann")
    assert_rows_equal(warehouse.read(SALES), [(7, 2, "05/02/2010", 12.5, True)])
    rejected_df = warehouse.read(REJECTED_ENTRIES).select("entered_by", "entry_text")
    assert_rows_equal(rejected_df, [("ann", "7 2")])


def test_failed_close_leaves_sales_unchanged_and_succeeds_with_fixed_files(
    run, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # The malformed lines are synthetic test data.
    (inbox / "sales.csv").write_text("junk\n1,1,08/01/2021,10,false\nmore junk\n")
    (inbox / "features.csv").write_text("1,08/01/2021,50,,,,,,,,,false\n")
    assert "defective" in run("close", warehouse.location, inbox, "week 1", status=1)
    assert warehouse.read(SALES).isEmpty() and warehouse.read(FEATURES).isEmpty()

    (inbox / "sales.csv").write_text(
        "1,1,08/01/2021,10,false\r\n1,2,08/01/2021,5,false\r\n"
    )
    assert "|table|dept_sales|2|" in run("close", warehouse.location, inbox, "week 1")
    assert_rows_equal(warehouse.read("store_avg_sales"), [(1, 15.0)])

    (inbox / "features2.csv").write_text("1,08/01/2021,60,,,,,,,,,false\n")
    run("restate", warehouse.location, inbox)
    assert_rows_equal(warehouse.read(FEATURES).select("temperature"), [(60.0,)])


def test_curation_and_intake_commands(run, warehouse, awkward_dir, tmp_path):
    run("import", warehouse.location, awkward_dir, SALES)
    run("clean", warehouse.location)
    run("history", warehouse.location, awkward_dir)
    expected = run_sql(awkward_dir, changes_sql.CLEAN_SALES_TABLE)
    assert_rows_equal(warehouse.read(CLEAN_SALES), expected)
    assert "|version|" in run("asof", warehouse.location, "2021-02-01T12:00")
    (tmp_path / "stores.csv").write_text("1,A,100\n2,B,50\n")
    assert "|stores|stores.csv|2|" in run("intake", warehouse.location, tmp_path)
