"""DuckDB reference queries for ``tillbook.plans.adhoc``."""

from tillbook.plans.inputs_sql import TOTAL_SALES, WEEKLY_TOTALS, round_half_up

ADHOC_SELECT = f"""
SELECT dept, count(*) AS row_count, count(DISTINCT store) AS store_count,
       {round_half_up(TOTAL_SALES)} AS total_sales,
       {round_half_up(f"{TOTAL_SALES} FILTER (WHERE is_holiday)")} AS holiday_sales
FROM dept_sales WHERE store IN (SELECT store FROM stores WHERE store_size >= 100000)
GROUP BY dept"""

STORES_ABOVE_CHAIN_AVERAGE = f"""
SELECT store, count(total) AS week_count FROM {WEEKLY_TOTALS}
GROUP BY store QUALIFY avg(total) > avg(avg(total)) OVER ()"""
