"""Tests that correction previews avoid shuffling all sales or reshuffling weeks per aggregation."""

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows
from tests.volumes import (
    DEPTS,
    ROW_COUNT,
    STORE_COUNT,
    WEEKS,
    history,
    make_corrections,
    shuffling_fewer_rows_than,
)
from tillbook.operators import joins, repairs


def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_correction_impact_does_not_shuffle_uncorrected_sales(spark, monkeypatch):
    session = without_broadcasts(spark, monkeypatch)
    sales_df = history(session)
    with shuffling_fewer_rows_than(session, ROW_COUNT / 4):
        impact = collect_rows(
            repairs.correction_impact(
                sales_df, make_corrections(sales_df.filter("dept = 0"), 3.0)
            )
        )
    expected_metrics = (WEEKS, WEEKS, DEPTS, DEPTS, DEPTS + 2, DEPTS + 2)
    assert_rows_equal(
        impact, [(store, *expected_metrics) for store in range(STORE_COUNT)]
    )


def test_correction_impact_does_not_reshuffle_weeks_per_aggregation(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    store_count, week_count = 200, 30
    sales_df = history(session, store_count, 1, week_count)
    with shuffling_fewer_rows_than(session, 3 * store_count * week_count):
        impact = collect_rows(
            repairs.correction_impact(
                sales_df, make_corrections(sales_df.filter("store = 0"), 3.0)
            )
        )
    assert impact == [(0, week_count, week_count, 1.0, 1.0, 3.0, 3.0)]


def test_date_repairs_do_not_shuffle_sales_with_valid_dates(spark, monkeypatch):
    session = without_broadcasts(spark, monkeypatch)
    sales_df = history(session)
    # Synthetic data: copy one department's rows and invalidate their dates with a trailing space.
    padded_df = sales_df.filter("dept = 0").withColumn(
        "week_date", F.concat("week_date", F.lit(" "))
    )
    with shuffling_fewer_rows_than(session, ROW_COUNT / 4):
        gap_flags = collect_rows(
            repairs.suggest_date_repairs(sales_df.union(padded_df)).select("fills_gap")
        )
    assert gap_flags == [(False,)] * STORE_COUNT * WEEKS
