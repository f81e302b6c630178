"""Test warehouse table lifecycle, crash safety and file retention."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_dataframe
from tillbook.jobs.upkeep import compact_by_year, delete_by_key
from tillbook.schemas import SALES, SCHEMAS, STORES
from tillbook.sources.catalog import create_table, insert_rows, create_unique_database
from tillbook.sources.layouts import UNDATED_PARTITION
from tillbook.sources.scratch import make_scratch_path, get_scratch_root
from tillbook.sources.tables import (
    GRACE_VERSIONS,
    Batch,
    TableExistsError,
    TableMissingError,
    WriteConflictError,
)
from tillbook.sources.warehouse import CORE_TABLES, Warehouse

JANUARY_ROW = (1, 1, "08/01/2021", 1.0, False)
MARCH_ROW = (2, 1, "05/03/2021", 2.0, True)
NEXT_YEAR_ROW = (1, 2, "07/01/2022", 4.0, None)
INVALID_DATE_ROW = (None, None, "soon", None, None)
ROWS = [JANUARY_ROW, JANUARY_ROW, MARCH_ROW, NEXT_YEAR_ROW, INVALID_DATE_ROW]


@pytest.fixture
def table(spark, warehouse):
    warehouse.core_table(SALES).append(make_dataframe(spark, SALES, ROWS))
    return warehouse.table(SALES)


def reopened(warehouse):
    return Warehouse(warehouse.spark, warehouse.location).table(SALES)


def test_create_and_drop_raise_unless_existence_flags_are_set(warehouse):
    table = warehouse.table(STORES)
    table.drop(if_present=True)
    for action in (table.drop, table.read):
        with pytest.raises(TableMissingError):
            action()
    table.create(SCHEMAS[STORES])
    table.create(SCHEMAS[SALES], if_absent=True)
    with pytest.raises(TableExistsError):
        table.create(SCHEMAS[STORES])
    assert (table.read().schema, table.read().count()) == (SCHEMAS[STORES], 0)


def test_open_creates_only_missing_tables(spark, warehouse, table):
    reopened_warehouse = Warehouse.open(spark, warehouse.location)
    assert reopened_warehouse.table_names() == sorted(CORE_TABLES)
    assert_rows_equal(reopened_warehouse.read("DEPT_Sales"), ROWS)


@pytest.mark.parametrize("name", ["../other", "a/b", "", "_streams"])
def test_rejects_path_traversal_and_invalid_table_names(warehouse, name):
    with pytest.raises(ValueError, match="Not a table name"):
        warehouse.table(name)


def test_append_resolves_columns_by_name_and_rejects_missing_columns(spark, table):
    df = make_dataframe(spark, SALES, [MARCH_ROW])
    table.append(df.select(*reversed(df.columns), F.lit("ignored")))
    with pytest.raises(AnalysisException):
        table.append(df.drop("dept"))
    assert_rows_equal(table.read(), [*ROWS, MARCH_ROW])


def test_batch_append_is_idempotent_across_runs(spark, warehouse, table):
    df = make_dataframe(spark, SALES, [MARCH_ROW])
    for batch in [
        Batch("a", 0),
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b"),
    ]:
        reopened(warehouse).append(df, batch)
    assert_rows_equal(table.read(), ROWS + [MARCH_ROW] * 3)


def test_rewrite_leaves_other_partitions_unchanged(spark, table):
    files_before = set(table.read().inputFiles())
    march_files = set(table.read([202103]).inputFiles())
    table.rewrite(
        lambda df: df.limit(0),
        table.periods_of(make_dataframe(spark, SALES, [MARCH_ROW])),
    )
    assert set(table.read().inputFiles()) == files_before - march_files
    assert_rows_equal(
        table.read(), [JANUARY_ROW, JANUARY_ROW, NEXT_YEAR_ROW, INVALID_DATE_ROW]
    )


def test_failed_or_interrupted_rewrite_preserves_data(warehouse, table, stop_after):
    with pytest.raises(Exception, match="task failed"):
        table.rewrite(
            lambda df: df.filter(F.raise_error(F.lit("task failed")).isNull())
        )
    with stop_after(0):
        table.rewrite(lambda df: df.limit(1))
    assert_rows_equal(reopened(warehouse).read(), ROWS)


def test_rewrite_raises_conflict_on_concurrent_append(spark, warehouse, table):
    def transform_with_concurrent_append(df):
        reopened(warehouse).append(make_dataframe(spark, SALES, [MARCH_ROW]))
        return df

    with pytest.raises(WriteConflictError):
        table.rewrite(transform_with_concurrent_append)
    assert_rows_equal(table.read(), [*ROWS, MARCH_ROW])


def test_concurrent_appends_both_commit(spark, warehouse, table, monkeypatch):
    original_save = table._save

    def save_with_concurrent_append(*args):
        reopened(warehouse).append(
            make_dataframe(spark, SALES, [MARCH_ROW]), Batch("other")
        )
        original_save(*args)

    monkeypatch.setattr(table, "_save", save_with_concurrent_append)
    table.append(make_dataframe(spark, SALES, [MARCH_ROW]), Batch("own"))
    assert_rows_equal(table.read(), [*ROWS, MARCH_ROW, MARCH_ROW])
    assert table.has_taken(Batch("other")) and table.has_taken(Batch("own"))


def test_unparseable_dates_share_one_partition(spark, warehouse):
    # The malformed dates are synthetic.
    rows = [(1, 1, f"99x01x{i:04d}", 1.0, False) for i in range(60)]
    warehouse.core_table(SALES).append(make_dataframe(spark, SALES, rows))
    assert warehouse.table(SALES).periods() == {UNDATED_PARTITION}


def test_append_enforces_string_length_limits(spark, warehouse):
    stores = warehouse.core_table(STORES)
    stores.append(make_dataframe(spark, STORES, [(1, "A  ", 1)]))
    with pytest.raises(Exception, match="too long for the column store_type"):
        stores.append(make_dataframe(spark, STORES, [(2, "AB", 1)]))
    assert_rows_equal(stores.read(), [(1, "A", 1)])


def test_catalog_tables_enforce_length_limits_and_are_partitioned_by_month(spark):
    database = create_unique_database(spark)
    oversized_row = (3, 3, "x" * 256, 3.0, False)
    name = create_table(spark, database, SALES)
    create_table(spark, database, SALES, if_absent=True)
    with pytest.raises(AnalysisException, match="already exists"):
        create_table(spark, database, SALES)
    rejected_df = insert_rows(
        database, SALES, make_dataframe(spark, SALES, [*ROWS, oversized_row])
    )
    assert_rows_equal(rejected_df, [oversized_row])
    assert_rows_equal(
        spark.sql(f"FROM {name} SELECT * WHERE period = 202103"), [(*MARCH_ROW, 202103)]
    )
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 4


def test_delete_by_key_removes_all_matches_and_keeps_null_keys(spark, table):
    keys = make_dataframe(
        spark, STORES, [(store, None, None) for store in (1, 1, 99, None)]
    ).select("store")
    march_files = table.read([202103]).inputFiles()
    for _ in range(2):
        delete_by_key(table, keys)
        assert table.read([202103]).inputFiles() == march_files
        assert table.read().schema == SCHEMAS[SALES]
        assert_rows_equal(table.read(), [MARCH_ROW, INVALID_DATE_ROW])


def test_compact_by_year_preserves_rows_and_reduces_file_count(spark, table):
    table.append(make_dataframe(spark, SALES, ROWS), Batch("second"))
    file_count_before = len(table.read().inputFiles())
    yearly_summary = compact_by_year(table)
    assert_rows_equal(
        yearly_summary,
        [(2021, 6, 2, 8.0, 1), (2022, 2, 1, 8.0, 1), (None, 2, 0, None, 1)],
    )
    assert len(table.read().inputFiles()) == 3 < file_count_before
    assert_rows_equal(table.read(), ROWS * 2)
    assert_rows_equal(
        table.read([2022, UNDATED_PARTITION]), [NEXT_YEAR_ROW, INVALID_DATE_ROW] * 2
    )
    assert table.has_taken(Batch("second"))


def test_routine_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.append(make_dataframe(spark, SALES, [MARCH_ROW]))
    january_files = table.read([202101]).inputFiles()
    table.compact()
    assert set(table.file_counts().values()) == {1}
    assert table.read([202101]).inputFiles() == january_files
    assert_rows_equal(table.read(), [*ROWS, MARCH_ROW])


def test_run_deletes_its_obsolete_directories_after_retention_window(spark, warehouse):
    table = warehouse.table(STORES)
    df = make_dataframe(spark, STORES, [(1, "A", 1)])
    for _ in range(GRACE_VERSIONS + 3):
        table.overwrite(df)
    assert len(table.unused_folders()) == GRACE_VERSIONS
    table.drop()
    assert table.unused_folders() == []


def test_orphan_directories_from_previous_run_are_listed_but_not_deleted(
    warehouse, table
):
    files = list(Path(warehouse.location).rglob("*.parquet"))
    reopened(warehouse).drop()
    (orphan_dir,) = warehouse.unused_folders()
    assert warehouse.table_names() == []
    assert files and all(
        file.exists() and file.is_relative_to(orphan_dir) for file in files
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(make_scratch_path(spark, "job")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
