"""Synthetic sales data and shuffle-volume assertions for tests."""

from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import functions as F

from tests.support import FIRST_FRIDAY

STORE_COUNT, DEPTS, WEEKS = 50, 100, 12
ROW_COUNT = STORE_COUNT * DEPTS * WEEKS


@contextmanager
def shuffling_fewer_rows_than(session, limit):
    """Assert that the block's jobs shuffle at least one row and fewer than ``limit`` in total."""
    sc, job_group = session.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    shuffled_rows = sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )
    assert 0 < shuffled_rows < limit, f"{shuffled_rows} rows were shuffled"


def history(session, stores=STORE_COUNT, depts=DEPTS, weeks=WEEKS):
    """Generate a sales row of 1.00 for every store, department and week."""
    row_id = F.col("id")
    week_date = F.date_add(
        F.lit(FIRST_FRIDAY), (row_id / (stores * depts)).cast("int") * 7
    )
    return session.range(0, stores * depts * weeks, numPartitions=4).select(
        (F.floor(row_id / depts) % stores).alias("store"),
        (row_id % depts).alias("dept"),
        F.date_format(week_date, "dd/MM/yyyy").alias("week_date"),
        F.lit(1.0).alias("weekly_sales"),
        F.lit(False).alias("is_holiday"),
    )


def make_corrections(sales, amount):
    """Build one correction per sales row that sets ``weekly_sales`` to ``amount``."""
    return sales.withColumn("weekly_sales", F.lit(amount)).select(
        F.xxhash64("store", "dept", "week_date").alias("correction_id"),
        F.lit("2022-01-01").cast("timestamp_ntz").alias("issued_at"),
        "*",
        F.lit(False).alias("is_void"),
    )
