"""Tests for jobs that write to the warehouse, covering quarantined rows and idempotent reruns."""

from datetime import datetime
from random import Random

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    make_feature_row,
    make_line_rows,
    make_dataframe,
    get_week_date,
    collect_rows,
    run_sql,
    write_dataset,
)
from tillbook.jobs import accounts, close, totals
from tillbook.jobs.corrections import (
    APPLIED_CORRECTIONS,
    KEYLESS_CORRECTIONS,
    apply_corrections,
)
from tillbook.jobs.entries import REJECTED_ENTRIES, ingest_entries
from tillbook.jobs.load import (
    FEEDS,
    Administrator,
    OverlongTextError,
    append_rows,
    import_table,
    read_feeds,
    rebuild_tables,
    get_quarantine_table_name,
    reload_table,
)
from tillbook.jobs.publish import ROW_COUNTS, publish_from_files
from tillbook.jobs.restatements import (
    INVALID_FEATURE_LINES,
    merge_features,
    merge_store_list,
)
from tillbook.operators import joins
from tillbook.operators.accounts import accounts_except
from tillbook.operators.entries import accepted_entries, validate_entries
from tillbook.plans import (
    changes,
    changes_sql,
    loads,
    loads_sql,
    reports_sql,
    tables_sql,
)
from tillbook.plans.inputs import prepare_working_warehouse
from tillbook.plans.loads import read_pending_inputs, restore_source_files
from tillbook.schemas import (
    ACCOUNTS,
    ACCOUNT_REQUESTS,
    CORRECTIONS,
    ENTRIES,
    FEATURES,
    FEATURES_LINES,
    SALES,
    STORES,
    STORES_LINES,
)
from tillbook.sources.datasets import read_table
from tillbook.sources.delimited import LINE_END
from tillbook.sources.tables import Batch
from tillbook.sources.warehouse import CORE_TABLES, Warehouse

# All logins, credentials and malformed lines in this module are synthetic test data.
NOON = datetime(2021, 2, 1, 12)
LATER = datetime(2021, 2, 2, 12)
SALES_ROW = (1, 1, get_week_date(0), 10.0, False)


def assert_reports_match(warehouse, data_dir):
    report_names = [
        name for name in warehouse.table_names() if hasattr(reports_sql, name.upper())
    ]
    assert len(report_names) == 11
    for name in report_names:
        expected = run_sql(data_dir, getattr(reports_sql, name.upper()))
        assert_rows_equal(warehouse.read(name), expected)


def test_rebuild_discards_appends_and_recovers_from_interruption(
    spark, warehouse, tmp_path, stop_after
):
    (tmp_path / "sales.csv").write_text(f"1,1,{get_week_date(0)},10,false\n\n")
    with pytest.raises(FileNotFoundError, match="features"):
        read_feeds(spark, str(tmp_path))
    (tmp_path / "features [north].csv").write_text("header\n")
    (tmp_path / "stores").mkdir()
    (tmp_path / "stores" / "all.csv").write_text("1,A,5\n2,B,6\n3,C,7")
    feeds = read_feeds(spark, str(tmp_path))
    administrator = Administrator("boss", "made-up")
    rebuild_tables(warehouse, feeds, administrator)
    warehouse.table(SALES).append(make_dataframe(spark, SALES, [SALES_ROW]))
    warehouse.table(ACCOUNTS).append(
        make_dataframe(spark, ACCOUNTS, [("ann", "made-up", False)])
    )
    with stop_after(5):
        rebuild_tables(warehouse, feeds, administrator)
    assert collect_rows(rebuild_tables(warehouse, feeds, administrator)) == [
        (1, 2, 3, 1)
    ]
    assert_rows_equal(warehouse.read(SALES), [SALES_ROW, (None,) * 5])
    assert collect_rows(warehouse.read(ACCOUNTS)) == [("boss", "made-up", True)]
    assert "made-up" not in repr(administrator)


def test_entries_are_appended_or_rejected_exactly_once(spark, warehouse):
    reasons = {
        "7 2 05/02/2010 12.5 true": None,
        "7, 3,,05/02/2010 , -4 FALSE a remark": None,
        "7 2 05/02/2010": "the entry has fewer than 5 values",
        " 7 2 05/02/2010 1 true": "store is not a whole number",
        "7 2 31/02/2010 1 true": "week_date is not a real date written dd/MM/yyyy",
        "7 2 05/02/2010 1 yes": "is_holiday is not true or false",
        None: "the entry has no text",
    }
    entries_df = make_dataframe(
        spark, ENTRIES, [(n, NOON, "ann", text) for n, text in enumerate(reasons)]
    )
    reload_table(warehouse, SALES, make_dataframe(spark, SALES, [SALES_ROW]))
    for _ in range(2):
        ingest_entries(warehouse, entries_df, Batch("monday"))
    appended_rows = [
        (7, 2, "05/02/2010", 12.5, True),
        (7, 3, "05/02/2010", -4.0, False),
    ]
    assert_rows_equal(warehouse.read(SALES), [SALES_ROW, *appended_rows])
    rejected_df = warehouse.read(REJECTED_ENTRIES).select("entry_text", "reason")
    assert_rows_equal(
        rejected_df, [(text, reason) for text, reason in reasons.items() if reason]
    )


def test_corrections_are_idempotent_and_recover_from_interruption(
    spark, awkward_dir, stop_after
):
    warehouse = prepare_working_warehouse(spark, awkward_dir, SALES)
    corrections_df = read_table(spark, awkward_dir, CORRECTIONS)
    with stop_after(3):
        apply_corrections(warehouse, corrections_df)
    for _ in range(2):
        apply_corrections(warehouse, corrections_df)
    expected = run_sql(awkward_dir, changes_sql.APPLY_SALES_CORRECTIONS)
    assert_rows_equal(warehouse.read(SALES), expected)
    null_key_rows = {row for row in collect_rows(corrections_df) if None in row[2:5]}
    assert_rows_equal(warehouse.read(KEYLESS_CORRECTIONS), null_key_rows)


def test_out_of_order_correction_does_not_restore_voided_key(spark, warehouse):
    reload_table(warehouse, SALES, make_dataframe(spark, SALES, [SALES_ROW, SALES_ROW]))
    apply_corrections(
        warehouse, make_dataframe(spark, CORRECTIONS, [(1, LATER, *SALES_ROW, True)])
    )
    apply_corrections(
        warehouse, make_dataframe(spark, CORRECTIONS, [(2, NOON, *SALES_ROW, False)])
    )
    assert collect_rows(warehouse.read(SALES)) == []


def test_correction_is_recorded_once_and_cleared_on_reload(spark, warehouse):
    def apply_correction(correction_id, issued_at, amount):
        correction = (correction_id, issued_at, *SALES_ROW[:3], amount, False, False)
        apply_corrections(warehouse, make_dataframe(spark, CORRECTIONS, [correction]))

    reload_table(warehouse, SALES, make_dataframe(spark, SALES, [SALES_ROW]))
    for _ in range(2):
        apply_correction(2, LATER, 999.0)
    assert warehouse.read(APPLIED_CORRECTIONS).count() == 1
    reload_table(warehouse, SALES, make_dataframe(spark, SALES, [SALES_ROW]))
    apply_correction(1, NOON, 7.0)
    assert collect_rows(warehouse.read(SALES).select("weekly_sales")) == [(7.0,)]


def test_rows_exceeding_max_length_are_quarantined_without_credentials(
    spark, warehouse
):
    rows = [
        ("a" * 255 + "  ", "x", True),
        ("b" * 256, "x", True),
        ("c", "y" * 255 + "\t", False),
    ]
    import_table(warehouse, ACCOUNTS, make_dataframe(spark, ACCOUNTS, rows[:2]))
    append_rows(
        warehouse,
        ACCOUNTS,
        make_dataframe(spark, ACCOUNTS, [rows[2], (None, "", None)]),
    )
    assert_rows_equal(
        warehouse.read(ACCOUNTS), [("a" * 255, "x", True), (None, "", None)]
    )
    expected_quarantined = [("b" * 256, True, "login"), ("c", False, "credential")]
    assert_rows_equal(
        warehouse.read(get_quarantine_table_name(ACCOUNTS)), expected_quarantined
    )
    with pytest.raises(
        OverlongTextError, match="^The credential has more than 255 characters$"
    ):
        Administrator("boss", "z" * 256)


def test_week_totals_are_recomputed_only_for_changed_months(spark, warehouse):
    reload_table(
        warehouse,
        SALES,
        make_dataframe(spark, SALES, [SALES_ROW, (1, 1, get_week_date(9), 1.0, True)]),
    )
    totals.refresh_week_totals(warehouse)
    january_files = warehouse.table(totals.REPORT_WEEKS).read([202101]).inputFiles()
    warehouse.table(SALES).append(
        make_dataframe(spark, SALES, [(1, 2, get_week_date(9), 2.0, False)])
    )
    week_totals_df = totals.refresh_week_totals(warehouse)
    expected = [
        (1, get_week_date(0), 1, 1000.0, 0, None),
        (1, get_week_date(9), 2, 300.0, 1, 100.0),
    ]
    assert_rows_equal(week_totals_df, expected)
    assert set(january_files) < set(week_totals_df.inputFiles())


def test_merge_features_replaces_all_rows_for_restated_week(spark, warehouse):
    existing_rows = [
        make_feature_row(1, get_week_date(week), cpi=1.0) for week in (0, 0, 1)
    ]
    reload_table(warehouse, FEATURES, make_dataframe(spark, FEATURES, existing_rows))
    lines = make_line_rows(
        f"1,{get_week_date(0)},10,,,,,,,,,false",
        f"1,{get_week_date(0)},20,NA,,,,,,,,yes",
        f"1,{get_week_date(0)},30",
        f"2,{get_week_date(9)},40,,,,,,,,,TRUE,extra",
    )
    for _ in range(2):
        merge_features(warehouse, make_dataframe(spark, FEATURES_LINES, lines))
    expected_merged = [
        make_feature_row(1, get_week_date(0), temperature=20.0),
        make_feature_row(1, get_week_date(1), cpi=1.0),
        make_feature_row(2, get_week_date(9), temperature=40.0, is_holiday=True),
    ]
    assert_rows_equal(warehouse.read(FEATURES), expected_merged)
    expected_invalid = [(*lines[2], "the line has fewer than 12 fields")]
    assert_rows_equal(warehouse.read(INVALID_FEATURE_LINES), expected_invalid)


def test_merge_store_list_upserts_only_listed_stores(spark, warehouse):
    reload_table(
        warehouse,
        STORES,
        make_dataframe(spark, STORES, [(1, "A", 5), (1, "B", 5), (2, "C", 6)]),
    )
    merge_store_list(
        warehouse,
        make_dataframe(spark, STORES_LINES, make_line_rows("Store", "1,C,9", "3,A,1")),
    )
    assert_rows_equal(warehouse.read(STORES), [(1, "C", 9), (2, "C", 6), (3, "A", 1)])


def test_totals_do_not_depend_on_how_entries_are_batched(spark, warehouse, awkward_dir):
    totals.build_totals(warehouse, read_table(spark, awkward_dir, SALES))
    entries = generate_edge_case_tables()[ENTRIES]
    for batch_id in (2, 0, 0, 1, 2):
        accepted_df = accepted_entries(
            validate_entries(make_dataframe(spark, ENTRIES, entries[batch_id::3]))
        )
        totals.add_to_totals(warehouse, accepted_df, Batch(f"part {batch_id}"))
    expected = run_sql(awkward_dir, changes_sql.REFRESH_WEEKLY_TOTALS)
    assert_rows_equal(totals.read_totals(warehouse), expected)


def test_add_and_delete_accounts_use_exact_string_matching(spark, warehouse):
    initial_rows = [
        ("a", "x", True),
        ("b", "x", False),
        ("b", "y", True),
        (None, "x", False),
    ]
    reload_table(warehouse, ACCOUNTS, make_dataframe(spark, ACCOUNTS, initial_rows))
    request_rows = [
        (1, NOON, "a", "AddUser", 'c",d', "z", "z"),
        (2, NOON, "a", "ADDUSER", "e", "z", "Z"),
        (3, NOON, "a", "deluser", "b", None, None),
        (4, NOON, "a", "DELUSER", "A", None, None),
    ]
    requests_df = make_dataframe(spark, ACCOUNT_REQUESTS, request_rows)
    accounts.add_accounts(warehouse, requests_df)
    accounts.delete_accounts(warehouse, requests_df)
    accounts_df = warehouse.read(ACCOUNTS)
    assert_rows_equal(
        accounts_df, [initial_rows[0], initial_rows[3], ('c",d', "z", False)]
    )
    assert collect_rows(accounts_except(accounts_df, 'c",d')) == [("a", True)]
    expected_rejected = [(2, NOON, "a", "e", "the repeated credential differs")]
    assert collect_rows(warehouse.read(accounts.REJECTED_REQUESTS)) == expected_rejected


@pytest.mark.parametrize("seed", range(3))
def test_request_replay_matches_sequential_processing(spark, warehouse, seed):
    tables = generate_edge_case_tables(seed)
    expected, requests = list(tables[ACCOUNTS]), tables[ACCOUNT_REQUESTS]
    admins = {
        login for login, _, is_admin in expected if is_admin and login is not None
    }
    for *_, requester, action, login, credential, confirmation in sorted(
        requests, key=lambda r: r[1::-1]
    ):
        if requester not in admins or login is None or action is None:
            continue
        if action.upper() == "DELUSER":
            expected = [row for row in expected if row[0] != login]
        elif (
            action.upper() == "ADDUSER"
            and credential is not None
            and credential == confirmation
        ):
            if max(len(login), len(credential)) <= 255:
                expected.append((login, credential, False))

    reload_table(warehouse, ACCOUNTS, make_dataframe(spark, ACCOUNTS, tables[ACCOUNTS]))
    unordered_df = make_dataframe(
        spark, ACCOUNT_REQUESTS, Random(seed).sample(requests, len(requests))
    )
    for _ in range(2):
        accounts.apply_requests(warehouse, unordered_df, Batch("requests"))
    assert_rows_equal(warehouse.read(ACCOUNTS), expected)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (changes.forecast_after_entries, changes_sql.FORECAST_AFTER_ENTRIES),
        (changes.refresh_weekly_totals, changes_sql.REFRESH_WEEKLY_TOTALS),
        (loads.load_stores_file, loads_sql.LOAD_STORES_FILE),
    ],
    ids=["entries", "totals", "files"],
)
def test_interrupted_query_resumes_in_given_warehouse(
    spark, awkward_dir, tmp_path, stop_after, query, statement
):
    with stop_after(1):
        query(spark, awkward_dir, at=str(tmp_path))
    for _ in range(2):
        result_df = query(spark, awkward_dir, at=str(tmp_path))
        assert_rows_equal(result_df, run_sql(awkward_dir, statement))


def test_corrections_merge_correctly_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    corrected_df = changes.apply_sales_corrections(session, awkward_dir)
    assert_rows_equal(
        corrected_df, run_sql(awkward_dir, changes_sql.APPLY_SALES_CORRECTIONS)
    )


def test_publish_after_interruption_does_not_duplicate_reports(
    spark, awkward_dir, tmp_path, stop_after
):
    input_dir = restore_source_files(spark, awkward_dir, *FEEDS)
    output_dir = str(tmp_path / "out")
    with stop_after(12):
        publish_from_files(spark, input_dir, output_dir, LINE_END)
    warehouse = publish_from_files(spark, input_dir, output_dir, LINE_END)
    loaded_dir = write_dataset(
        tmp_path / "loaded",
        dept_sales=collect_rows(run_sql(awkward_dir, loads_sql.LOAD_SALES_FILE)),
        store_features=collect_rows(run_sql(awkward_dir, loads_sql.LOAD_FEATURES_FILE)),
    )
    assert collect_rows(warehouse.read(ROW_COUNTS)) == [(200, 400, 40)]
    assert_reports_match(warehouse, loaded_dir)


def test_close_recovers_from_repeated_interruptions(
    spark, awkward_dir, tmp_path, stop_after
):
    location = prepare_working_warehouse(
        spark, awkward_dir, SALES, FEATURES, STORES
    ).location
    warehouse = Warehouse(spark, location)
    close_inputs = read_pending_inputs(warehouse, awkward_dir)
    for count in (2, 5, 12):
        with stop_after(count):
            close.close_week(Warehouse(spark, location), "week 1", close_inputs, 1.0)
    metrics = dict(
        collect_rows(
            close.close_week(warehouse, "week 1", close_inputs, 1.0).drop("section")
        )
    )

    combined_sql = f"{tables_sql.APPEND_ENTRIES} UNION ALL {loads_sql.LOAD_SALES_FILE}"
    combined_dir = write_dataset(
        tmp_path / "enlarged",
        dept_sales=collect_rows(run_sql(awkward_dir, combined_sql)),
        sales_corrections=collect_rows(close_inputs.corrections),
    )
    expected_sales = collect_rows(
        run_sql(combined_dir, changes_sql.APPLY_SALES_CORRECTIONS)
    )
    expected_features = collect_rows(
        run_sql(awkward_dir, changes_sql.MERGE_FEATURES_FILE)
    )
    assert_rows_equal(warehouse.read(SALES), expected_sales)
    assert_rows_equal(warehouse.read(FEATURES), expected_features)
    closed_dir = write_dataset(
        tmp_path / "closed", dept_sales=expected_sales, store_features=expected_features
    )
    assert_reports_match(warehouse, closed_dir)
    assert metrics[SALES] == len(expected_sales)
    loaded_rows = collect_rows(run_sql(awkward_dir, loads_sql.LOAD_SALES_FILE))
    assert metrics["null_store"] == sum(row[0] is None for row in loaded_rows)

    for name in (SALES, FEATURES):
        reload_table(warehouse, name, make_dataframe(spark, name, []))
    assert set(warehouse.table_names()) <= set(CORE_TABLES)


def test_close_validation_failure_leaves_tables_unchanged(
    spark, awkward_dir, monkeypatch
):
    warehouse = prepare_working_warehouse(spark, awkward_dir, SALES, FEATURES, STORES)
    close_inputs = read_pending_inputs(warehouse, awkward_dir)
    with pytest.raises(close.CloseRefusedError, match="defective"):
        loads.weekly_close(spark, awkward_dir, at=warehouse.location)
    monkeypatch.setattr(close, "without_keys", lambda df, _: df.limit(3))
    with pytest.raises(close.CloseRefusedError, match="do not reconcile"):
        close.close_week(warehouse, "week 1", close_inputs, 1.0)
    for name in warehouse.table_names():
        assert_rows_equal(
            warehouse.read(name), generate_edge_case_tables().get(name, [])
        )
