"""DuckDB SQL equivalents of the final results of ``tillbook.plans.streams``."""

from tillbook.plans.inputs_sql import (
    ACCEPTED_ENTRIES,
    CORRECTED_SALES,
    PARSED_SALES,
    TOTAL_SALES,
    WEEKLY_TOTALS,
    real_date,
    round_half_up,
)
from tillbook.plans.reports_sql import FUEL_LIFT_BY_STORE, NEXT_WEEK_FORECAST

STREAM_LOAD_SALES_FILES = f"""
SELECT file_name, count(*) AS row_count, count(DISTINCT store) AS store_count,
       {round_half_up(TOTAL_SALES)} AS total_sales
FROM {PARSED_SALES} GROUP BY file_name"""

STREAM_INGEST_SALES_LINES = f"SELECT * FROM {ACCEPTED_ENTRIES}"

STREAM_STORE_AVG_SALES = f"""
SELECT store, count(total) AS week_count, {round_half_up("avg(total)")} AS avg_sales
FROM {WEEKLY_TOTALS} GROUP BY store"""

STREAM_NEXT_WEEK_FORECAST = NEXT_WEEK_FORECAST

STREAM_FUEL_LIFT = FUEL_LIFT_BY_STORE

STREAM_APPLY_CORRECTIONS = f"""
SELECT store, count(*) AS row_count, {round_half_up(TOTAL_SALES)} AS total_sales
FROM {CORRECTED_SALES} GROUP BY store"""

STREAM_DAILY_CORRECTIONS = f"""
SELECT CAST(issued_at AS DATE) AS issue_date, count(*) AS correction_count,
       count(*) FILTER (WHERE is_void) AS void_count, count(DISTINCT store) AS store_count,
       CAST(max(CAST(issued_at AS DATE) - {real_date()}) AS INT) AS max_age_days
FROM (SELECT DISTINCT * FROM sales_corrections) GROUP BY issue_date"""
