"""Tests that key sets too large to broadcast give exact results without shuffling unaffected rows."""

import pytest

from tests.support import assert_rows_equal, make_dataframe, collect_rows
from tests.volumes import (
    DEPTS,
    ROW_COUNT,
    STORE_COUNT,
    history,
    make_corrections,
    shuffling_fewer_rows_than,
)
from tillbook.jobs.close import CloseInputs, close_week
from tillbook.jobs.corrections import apply_corrections
from tillbook.jobs.load import reload_table
from tillbook.operators import joins, key_filter
from tillbook.schemas import ENTRIES, FEATURES_LINES, SALES, SALES_LINES, STORES_LINES
from tillbook.session import create_small_df
from tillbook.sources import tables
from tillbook.sources.warehouse import Warehouse


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session with broadcast joins disabled to simulate large key sets."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_close_does_not_shuffle_historical_sales(large, tmp_path):
    warehouse = Warehouse.open(large, str(tmp_path))
    sales_df = history(large)
    reload_table(warehouse, SALES, sales_df)
    empty_dfs = (
        make_dataframe(large, name, [])
        for name in (SALES_LINES, FEATURES_LINES, STORES_LINES, ENTRIES)
    )
    close_inputs = CloseInputs(
        *empty_dfs, make_corrections(sales_df.filter("dept = 0"), 3.0)
    )
    with shuffling_fewer_rows_than(large, ROW_COUNT / 2):
        close_week(warehouse, "week 1", close_inputs)
    expected = [(store, DEPTS + 2.0) for store in range(STORE_COUNT)]
    assert_rows_equal(warehouse.read("store_avg_sales"), expected)


def test_corrections_preserve_all_rows_when_rewrite_is_split_across_tasks(
    large, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "REWRITE_TASK_BYTES", 1)
    warehouse = Warehouse(large, str(tmp_path))
    sales_df = history(large, depts=3)
    reload_table(warehouse, SALES, sales_df)
    for amount in (3.0, 5.0):
        apply_corrections(
            warehouse, make_corrections(sales_df.filter("dept = 0"), amount)
        )
    expected = [
        (store, dept, week, 1.0 if dept else 5.0, is_holiday)
        for store, dept, week, _, is_holiday in collect_rows(sales_df)
    ]
    assert_rows_equal(warehouse.read(SALES), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "max_blocks", [1, key_filter.MAX_BLOCKS], ids=["overfull", "roomy"]
)
def test_sparse_join_matches_standard_join(large, monkeypatch, how, max_blocks):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    keys = [
        (number, text)
        for number in (*range(-300, 300), None)
        for text in ("a", "", None)
    ]
    df = create_small_df(large, keys * 2, "n long, text string")
    lookup_rows = [
        (*key, i) for i, key in enumerate(keys) if i % 7 == 0 or key[0] is None
    ]
    lookup_df = create_small_df(large, lookup_rows, "n long, text string, place int")
    joined_df = joins.join_sparse(df, lookup_df, df.columns, how)
    assert_rows_equal(joined_df, df.join(lookup_df, df.columns, how))


@pytest.mark.parametrize(
    ("stored", "wanted"),
    [
        ("id", "int(id)"),
        ("collate('a' || id, 'UTF8_LCASE')", "collate('A' || id, 'UTF8_LCASE')"),
    ],
)
def test_sparse_join_matches_equal_keys_with_different_hashes(large, stored, wanted):
    df = large.range(50).selectExpr(f"{stored} AS key")
    lookup_df = large.range(20).selectExpr(f"{wanted} AS key")
    assert joins.join_sparse(df, lookup_df, ["key"], "left_anti").count() == 30
