"""Compare streaming and batch results with incremental, out-of-order input and mid-batch crashes."""

import os
import time
from datetime import datetime
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_feature_row,
    make_line_rows,
    make_dataframe,
    get_week_date,
    collect_rows,
    run_sql,
)
from tillbook.jobs.corrections import KEYLESS_CORRECTIONS
from tillbook.jobs.entries import REJECTED_ENTRIES
from tillbook.jobs.load import reload_table
from tillbook.plans import changes_sql, loads_sql, streams, streams_sql
from tillbook.schemas import CORRECTIONS, ENTRIES, FEATURES, SALES, SALES_LINES
from tillbook.sources.datasets import FILE_STREAM_OPTIONS, read_table, stream_table
from tillbook.sources.delimited import stream_lines
from tillbook.sources.tables import Batch, Table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import corrections, ingest, reports, runner

TABLES = generate_edge_case_tables()


class StreamHarness:
    """Add files to a source directory and restart a streaming query to process them."""

    def __init__(self, warehouse, folder, start, *table_names):
        self.warehouse = warehouse
        self.folder = folder
        self.start = start
        self.names = table_names
        for name in table_names:
            (folder / f"{name}.parquet").mkdir()

    def deliver(self, name, rows):
        table_dir = self.folder / f"{name}.parquet"
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{file_index}.parquet"
        )
        # Backdate each file to a month before the previous one to simulate late arrival.
        mtime = time.time() - file_index * 30 * 24 * 3600
        os.utime(table_dir / f"{file_index}.parquet", (mtime, mtime))

    def catch_up(self):
        spark = self.warehouse.spark
        input_streams = [
            stream_table(spark, str(self.folder), name) for name in self.names
        ]
        self.start(
            Warehouse(spark, self.warehouse.location), *input_streams
        ).awaitTermination()


@pytest.fixture
def replay(warehouse, tmp_path, stop_after):
    """Stream each edge-case table in three batches, crashing the second after N table commits."""

    def run(start, *table_names, changes_before_stop):
        harness = StreamHarness(warehouse, tmp_path, start, *table_names)
        shuffled = {
            name: Random(1).sample(TABLES[name], len(TABLES[name]))
            for name in table_names
        }
        for batch_index in range(3):
            for name in table_names:
                harness.deliver(name, shuffled[name][batch_index::3])
                if batch_index == 1:
                    with stop_after(changes_before_stop):
                        harness.catch_up()
                harness.catch_up()
        harness.catch_up()

    return run


def test_each_line_is_loaded_exactly_once(replay, warehouse, awkward_dir):
    replay(ingest.start_file_load, SALES_LINES, changes_before_stop=0)
    assert_rows_equal(
        warehouse.read(SALES), run_sql(awkward_dir, loads_sql.LOAD_SALES_FILE)
    )


def test_running_stream_ingests_new_text_files(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    lines = stream_lines(spark, str(landing_dir))
    query = ingest.start_file_load(warehouse, lines, every="0 seconds", into="landed")
    try:
        for name in ("a.csv", "b.csv"):
            (tmp_path / name).write_text("1,2,x,3,true\n")
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [(name, 1, 2, "x", 3.0, True) for name in ("a.csv", "b.csv")]
    assert_rows_equal(warehouse.read("landed"), expected)


def test_each_entry_is_routed_to_exactly_one_output(replay, warehouse, awkward_dir):
    replay(
        partial(ingest.start_entry_ingest, into="entered"),
        ENTRIES,
        changes_before_stop=1,
    )
    accepted_df = warehouse.read("entered")
    rejected_df = warehouse.read(REJECTED_ENTRIES)
    assert_rows_equal(
        accepted_df, run_sql(awkward_dir, streams_sql.STREAM_INGEST_SALES_LINES)
    )
    ids = accepted_df.select("entry_id").union(rejected_df.select("entry_id"))
    assert_rows_equal(ids, [row[:1] for row in TABLES[ENTRIES]])


def test_late_rows_update_averages(replay, warehouse, awkward_dir):
    replay(reports.start_store_averages, SALES, changes_before_stop=1)
    averages = warehouse.read(reports.LIVE_AVERAGES).select(
        "store", "week_count", "avg_sales"
    )
    assert_rows_equal(
        averages, run_sql(awkward_dir, streams_sql.STREAM_STORE_AVG_SALES)
    )


def test_single_run_processes_backlog_in_multiple_micro_batches(
    spark, warehouse, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setitem(FILE_STREAM_OPTIONS, "maxBytesPerTrigger", 1)
    harness = StreamHarness(warehouse, tmp_path, reports.start_store_averages, SALES)
    for batch_index in range(3):
        harness.deliver(SALES, TABLES[SALES][batch_index::3])
    averages = streams.stream_store_avg_sales(
        spark, str(tmp_path), at=warehouse.location
    )
    assert warehouse.table(reports.LIVE_AVERAGES).has_taken(
        Batch(reports.LIVE_AVERAGES, 2)
    )
    assert_rows_equal(
        averages, run_sql(awkward_dir, streams_sql.STREAM_STORE_AVG_SALES)
    )


def test_late_rows_update_forecasts(replay, warehouse, awkward_dir):
    replay(reports.start_forecasts, SALES, changes_before_stop=1)
    expected = run_sql(awkward_dir, streams_sql.STREAM_NEXT_WEEK_FORECAST)
    assert_rows_equal(warehouse.read(reports.LIVE_FORECASTS), expected)


def test_either_input_stream_updates_lifts(replay, warehouse, awkward_dir):
    start = partial(reports.start_factor_lift, factor="fuel_price")
    replay(start, SALES, FEATURES, changes_before_stop=1)
    expected = run_sql(awkward_dir, streams_sql.STREAM_FUEL_LIFT)
    assert_rows_equal(
        warehouse.read(reports.get_live_lift_table_name("fuel_price")), expected
    )


def test_corrections_merge_in_any_order(spark, replay, warehouse, awkward_dir):
    reload_table(warehouse, SALES, read_table(spark, awkward_dir, SALES))
    replay(corrections.start_correction_merge, CORRECTIONS, changes_before_stop=1)
    expected = run_sql(awkward_dir, changes_sql.APPLY_SALES_CORRECTIONS)
    assert_rows_equal(warehouse.read(SALES), expected)
    null_key_rows = {row for row in TABLES[CORRECTIONS] if None in row[2:5]}
    assert_rows_equal(warehouse.read(KEYLESS_CORRECTIONS), null_key_rows)


def test_stale_correction_does_not_restore_deleted_key(warehouse, tmp_path):
    harness = StreamHarness(
        warehouse, tmp_path, corrections.start_correction_merge, CORRECTIONS
    )
    sale = (1, 1, get_week_date(0), 5.0, False)
    events = [(1, False, [sale]), (3, True, []), (2, False, []), (4, False, [sale])]
    for day, is_void, expected in events:
        harness.deliver(CORRECTIONS, [(day, datetime(2021, 2, day), *sale, is_void)])
        harness.catch_up()
        assert collect_rows(warehouse.read(SALES)) == expected


def test_redelivered_corrections_are_deduplicated_per_day(
    replay, warehouse, awkward_dir
):
    replay(corrections.start_daily_figures, CORRECTIONS, changes_before_stop=1)
    expected = run_sql(awkward_dir, streams_sql.STREAM_DAILY_CORRECTIONS)
    assert_rows_equal(warehouse.read(corrections.DAILY_CORRECTIONS), expected)


@pytest.mark.parametrize(
    "name", [name for name in vars(streams_sql) if name.startswith("STREAM_")]
)
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, name):
    for table in TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    assert getattr(streams, name.lower())(spark, str(tmp_path)).isEmpty()


def test_stream_auto_compacts_small_files(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    harness = StreamHarness(warehouse, tmp_path, ingest.start_file_load, SALES_LINES)
    for expected_file_count in (1, 2, 1):
        harness.deliver(SALES_LINES, make_line_rows(f"1,1,{get_week_date(0)},5,true"))
        harness.catch_up()
        assert warehouse.table(SALES).file_counts() == {202101: expected_file_count}
    assert warehouse.read(SALES).count() == 3


def test_lost_checkpoint_raises_and_table_reload_resets_stream(
    spark, warehouse, tmp_path, monkeypatch
):
    harness = StreamHarness(warehouse, tmp_path, ingest.start_file_load, SALES_LINES)
    harness.deliver(SALES_LINES, make_line_rows(f"1,1,{get_week_date(0)},5,true"))
    harness.catch_up()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="another checkpoint"
    ):
        patch.setattr(
            Table, "stream_checkpoint", lambda *_: str(tmp_path / "elsewhere")
        )
        harness.catch_up()
    reload_table(warehouse, SALES, make_dataframe(spark, SALES, []))
    harness.catch_up()
    assert warehouse.read(SALES).count() == 1


@pytest.fixture
def folders_read(monkeypatch):
    """Record the table name and partition of every data directory read during the test."""
    partitions_read = set()
    original_read = Table._rows

    def record_read(table, version, folders):
        name = table._folder.location.rpartition("/")[2]
        partitions_read.update((name, folder.rpartition("=")[2]) for folder in folders)
        return original_read(table, version, folders)

    monkeypatch.setattr(Table, "_rows", record_read)
    return partitions_read


def test_correction_batch_does_not_read_or_rewrite_sales(
    spark, warehouse, tmp_path, folders_read
):
    history = [(1, 1, get_week_date(week), 1.0, False) for week in (0, 5, 10)]
    reload_table(warehouse, SALES, make_dataframe(spark, SALES, history))
    files_before = set(warehouse.read(SALES).inputFiles())
    harness = StreamHarness(
        warehouse, tmp_path, corrections.start_correction_merge, CORRECTIONS
    )
    corrected_rows = [(1, 1, get_week_date(week), 9.0, False) for week in (0, 5)]
    for correction_id, sale in enumerate(corrected_rows):
        folders_read.clear()
        harness.deliver(
            CORRECTIONS, [(correction_id, datetime(2021, 6, 1), *sale, False)]
        )
        harness.catch_up()
        assert not folders_read
    assert files_before < set(warehouse.read(SALES).inputFiles())

    # A correction does not apply to rows appended later, either before or after compaction.
    warehouse.table(SALES).append(make_dataframe(spark, SALES, history[:1]))
    for _ in range(2):
        assert_rows_equal(
            warehouse.read(SALES), [*corrected_rows, history[0], history[2]]
        )
        warehouse.table(SALES).compact()


def test_single_store_batch_reads_only_its_partition(warehouse, tmp_path, folders_read):
    start = partial(reports.start_factor_lift, factor="fuel_price")
    harness = StreamHarness(warehouse, tmp_path, start, SALES, FEATURES)
    stores = range(6)
    harness.deliver(
        SALES,
        [
            (s, 1, get_week_date(w), 10.0 + 20 * w, False)
            for s in stores
            for w in (0, 1)
        ],
    )
    prices = [
        make_feature_row(s, get_week_date(w), fuel_price=1.0 + w)
        for s in stores
        for w in (0, 1)
    ]
    harness.deliver(FEATURES, prices)
    harness.catch_up()
    folders_read.clear()
    harness.deliver(SALES, [(0, 2, get_week_date(0), 20.0, False)])
    harness.catch_up()
    assert len({partition for _, partition in folders_read}) == 1
    lifts = warehouse.read(reports.get_live_lift_table_name("fuel_price"))
    assert_rows_equal(lifts, [(store, 50.0 if store else 0.0) for store in stores])
