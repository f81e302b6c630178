"""Ad hoc SQL queries over ``dept_sales``, ``store_features`` and ``stores``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.adhoc import create_analyst_session, run_queries, run_query
from tillbook.schemas import ADHOC_QUERIES, FEATURES, SALES, STORES
from tillbook.sources.datasets import read_table
from tillbook.sources.scratch import make_scratch_path

DEPARTMENTS_OF_LARGE_STORES = """
WITH large_stores AS (SELECT store FROM stores WHERE store_size >= 100000),
store_departments AS (
    SELECT store, dept, count(*) AS row_count, sum(weekly_sales) AS total_sales,
           sum(weekly_sales) FILTER (WHERE is_holiday) AS holiday_sales
    FROM dept_sales
    GROUP BY store, dept
)
SELECT dept, sum(row_count) AS row_count, count(*) AS store_count,
       -- The inner rounding clears the noise of adding doubles.
       round(round(sum(total_sales), 6), 2) AS total_sales,
       round(round(sum(holiday_sales), 6), 2) AS holiday_sales
FROM store_departments LEFT SEMI JOIN large_stores USING (store)
GROUP BY dept
"""

STORES_ABOVE_CHAIN_AVERAGE = """
WITH weeks AS (SELECT store, sum(weekly_sales) AS total FROM dept_sales GROUP BY store, week_date),
averages AS (SELECT store, count(total) AS week_count, avg(total) AS mean FROM weeks GROUP BY store)
SELECT store, week_count FROM averages WHERE mean > (SELECT avg(mean) FROM averages)
"""


def _create_session(spark: SparkSession, data_dir: str) -> SparkSession:
    session = create_analyst_session(spark)
    for table_name in (SALES, FEATURES, STORES):
        read_table(session, data_dir, table_name).createTempView(table_name)
    return session


def adhoc_select(
    spark: SparkSession, data_dir: str, sql_text: str = DEPARTMENTS_OF_LARGE_STORES
) -> DataFrame:
    """Run a read-only SQL query, defaulting to department totals for large stores."""
    return run_query(_create_session(spark, data_dir), sql_text)


def stores_above_chain_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores whose mean weekly sales exceed the average across stores, using CTEs."""
    return adhoc_select(spark, data_dir, STORES_ABOVE_CHAIN_AVERAGE)


def adhoc_select_batch(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Run the ad hoc queries, write results to ``results_dir`` and return each query's status."""
    queries_df = read_table(spark, data_dir, ADHOC_QUERIES)
    results_dir = results_dir or make_scratch_path(spark, "adhoc-results")
    return run_queries(_create_session(spark, data_dir), queries_df, results_dir)
