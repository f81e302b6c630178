"""Test scalability requirements: efficient physical plans and data skew handling."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows
from tillbook.jobs.upkeep import delete_by_key
from tillbook.operators.joins import join_lookup
from tillbook.operators.ranking import rank_descending, with_rows_before
from tillbook.plans import audits, factors, reports, sales, steps
from tillbook.plans.inputs import prepare_working_warehouse
from tillbook.schemas import SALES
from tillbook.session import create_small_df


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that plans queries on small tables as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def get_executed_plan(df):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    initial_plan_pattern = r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1   .*\n?)*"
    return re.sub(initial_plan_pattern, "", execution.executedPlan().toString())


@pytest.mark.parametrize(
    "query",
    [
        reports.store_avg_sales,
        reports.best_worst_store,
        reports.fuel_lift_by_store,
        reports.temperature_lift_summary,
        reports.holiday_lift_by_store,
        reports.next_week_forecast,
        factors.lift_summary_by_store_type,
        factors.fuel_price_band_response,
        factors.fuel_lift_by_dept,
        factors.factor_correlations,
        sales.top_departments_per_store,
        sales.sales_rollup,
        sales.same_store_growth,
        audits.audit_sales_quality,
        audits.unusual_store_weeks,
        steps.above_average_weeks,
        steps.averages_in_range,
        steps.extreme_stores,
        steps.best_worst_month,
    ],
)
def test_plan_scans_sales_once_without_python_udfs_cross_joins_or_forced_broadcasts(
    large, small_dir, query
):
    plan = get_executed_plan(query(large, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*weekly_sales", plan)) == 1
    assert not re.search("Python|Cartesian|Broadcast", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(large, small_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*PushedFilters: \[(.*?)\]",
        get_executed_plan(reports.fuel_lift_by_store(large, small_dir)),
    )
    assert {re.sub(r"#\w+", "", columns) for columns, _ in scans} == {
        "store,week_date,weekly_sales",
        "store,week_date,fuel_price",
        "store,fuel_price",
    }
    assert all("IsNotNull(store)" in pushed_filters for _, pushed_filters in scans)


def test_window_group_limit_is_applied_before_shuffle(large, small_dir):
    plan = get_executed_plan(reports.next_week_forecast(large, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_dates_are_parsed_after_weekly_aggregation(large, small_dir):
    plan = get_executed_plan(sales.store_moving_average(large, small_dir))
    assert "as date" not in plan[plan.rindex("Exchange") :]


def test_deleting_few_keys_uses_broadcast_join_without_shuffle(
    large, small_dir, monkeypatch
):
    table = prepare_working_warehouse(large, small_dir, SALES).table(SALES)
    write_plans = []
    monkeypatch.setattr(
        table, "_save", lambda df, *_: write_plans.append(get_executed_plan(df))
    )
    delete_by_key(table, large.range(3).toDF("store"))
    (plan,) = write_plans
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def make_skewed_df(spark):
    """Return 60,000 rows, about a third of which have the hot key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    ids_df = spark.range(0, 60_000, numPartitions=16)
    return ids_df.select(key.alias("key"), F.xxhash64("id").alias("x"))


def test_salting_distributes_hot_key_with_identical_rows(large):
    skewed_df = make_skewed_df(large).select("key")
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    key_partitions = collect_rows(joined_df.select("key", F.spark_partition_id()))
    rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert rows_per_partition.total() == 20_040
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_skew_join_applies_between_aggregations_on_join_key(large):
    skewed_df = make_skewed_df(large)
    joined_df = join_lookup(
        skewed_df,
        skewed_df.groupBy("key").agg(F.avg("x").alias("mean")),
        ["key"],
        copies=1,
    )
    above_mean_counts = joined_df.groupBy("key").agg(
        F.count_if(F.col("x") > F.col("mean"))
    )
    assert "skew=true" in get_executed_plan(above_mean_counts)


def test_ranks_are_correct_across_range_partitions(large):
    rng = Random(5)
    values = [0.0, None] * 99 + [quarters / 4 for quarters in range(-99, 99)]
    rows = [(n, rng.choice([*"AAAB", None]), rng.choice(values)) for n in range(600)]
    df = create_small_df(large, rows, "n int, kind string, value double")
    non_null_rows = [row for row in rows if row[2] is not None]
    assert_rows_equal(
        rank_descending(df, "kind", "value", "rank"),
        [
            (n, k, v, 1 + sum(o[1] == k and o[2] > v for o in non_null_rows))
            for n, k, v in non_null_rows
        ],
    )
    assert_rows_equal(
        with_rows_before(df, "kind", [F.desc("n")], F.lit(1)),
        [(n, k, v, sum(o[1] == k and o[0] > n for o in rows)) for n, k, v in rows],
    )
