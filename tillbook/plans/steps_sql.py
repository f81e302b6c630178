"""DuckDB SQL equivalents of ``tillbook.plans.steps``."""

from tillbook.plans.inputs_sql import (
    DATED_WEEKLY_TOTALS,
    HAS_MARKDOWN,
    NEWEST_FIRST,
    SALES_WITH_FEATURES,
    WEEKLY_TOTALS,
    pct_change,
    to_decimal,
    build_factor_lifts_query,
    build_holiday_lifts_query,
    mean,
    build_ranked_weeks_query,
    real_date,
    round_half_up,
)
from tillbook.plans.reports_sql import NEXT_WEEK_FORECAST, SPREAD, STORE_AVG_SALES
from tillbook.plans.sales_sql import WEEKLY_STORE_SALES, build_latest_weeks_query

_WEEKLY_SALES_COLUMNS = (
    f"store, week_date, real_date, {round_half_up('total')} AS weekly_sales"
)
_LIFT_MEAN_COLUMNS = f"store, {round_half_up('baseline')} AS avg_sales, {round_half_up('chosen')} AS avg_subset"
_WEEKS_WITH_PREVIOUS_TOTAL = f"""(
    SELECT *, lag(total) OVER (PARTITION BY store ORDER BY real_date) AS previous
    FROM {DATED_WEEKLY_TOTALS})"""

STORES_IN_ORDER = "SELECT * FROM stores ORDER BY store NULLS FIRST"

STORES_OF_OTHER_TYPES = "SELECT * FROM stores WHERE store_type <> 'A'"

HOLIDAY_SALES = "SELECT * FROM dept_sales WHERE is_holiday"

LARGEST_POSTINGS = """
SELECT CAST(row_number() OVER (
           ORDER BY weekly_sales DESC NULLS LAST, store NULLS FIRST, dept NULLS FIRST,
                    week_date NULLS FIRST, is_holiday NULLS FIRST) AS INT) AS place, *
FROM dept_sales ORDER BY place LIMIT 20"""

MEAN_POSTINGS = f"""
SELECT store, dept, {round_half_up(f"avg({to_decimal('weekly_sales')})")} AS mean_posting
FROM dept_sales GROUP BY store, dept"""

DATE_SPELLINGS = f"""
SELECT week_date, count(*) AS row_count, {real_date()} AS real_date
FROM dept_sales GROUP BY week_date"""

REPORT_READINGS = f"""
SELECT store, week_date, fuel_price, temperature, unemployment, {HAS_MARKDOWN} AS is_promoted
FROM store_features"""

WEEKS_IN_ORDER = f"{WEEKLY_STORE_SALES} ORDER BY store NULLS FIRST, {NEWEST_FIRST}"

NUMBERED_WEEKS = (
    f"SELECT {_WEEKLY_SALES_COLUMNS}, seqnum FROM {build_ranked_weeks_query()}"
)

LATEST_QUARTER_PER_STORE = build_latest_weeks_query(13)

ABOVE_AVERAGE_WEEKS = f"""
SELECT {_WEEKLY_SALES_COLUMNS} FROM {WEEKLY_TOTALS} WHERE store IS NOT NULL
WINDOW own AS (PARTITION BY store) QUALIFY total * count(total) OVER own > sum(total) OVER own"""

MEAN_WEEKLY_SALES = f"""
SELECT store, count(total) AS week_count, avg(CAST(total * 100 AS DOUBLE)) / 100 AS avg_sales
FROM {WEEKLY_TOTALS} GROUP BY store"""

AVERAGE_SALES_RANGE = f"""
SELECT max(avg_sales) AS max_sales, min(avg_sales) AS min_sales FROM ({STORE_AVG_SALES})"""

AVERAGES_IN_RANGE = f"""
SELECT *, max(avg_sales) OVER () AS max_sales, min(avg_sales) OVER () AS min_sales
FROM ({STORE_AVG_SALES})"""

EXTREME_STORES = f"""
SELECT store, avg_sales, avg_sales = max_sales AS is_best, avg_sales = min_sales AS is_worst
FROM ({AVERAGES_IN_RANGE}) WHERE avg_sales IN (max_sales, min_sales)"""

FACTOR_MEANS = f"""
SELECT store, {mean("fuel_price")} AS fuel_price_mean,
       {mean("temperature")} AS temperature_mean,
       {mean("unemployment")} AS unemployment_mean
FROM store_features WHERE store IS NOT NULL GROUP BY store"""

FUEL_PAIRS = f"""
SELECT store, week_date, {round_half_up("total")} AS weekly_sales, fuel_price, fuel_price_mean
FROM {SALES_WITH_FEATURES} JOIN ({FACTOR_MEANS}) USING (store)"""

FUEL_LIFT_MEANS = (
    f"SELECT {_LIFT_MEAN_COLUMNS} FROM {build_factor_lifts_query('fuel_price')}"
)

HOLIDAY_LIFT_MEANS = f"SELECT {_LIFT_MEAN_COLUMNS} FROM {build_holiday_lifts_query()}"

BEST_WORST_MONTH = f"""
WITH months AS (
    SELECT CAST(month(real_date) AS INT) AS number, {round_half_up("avg(total)")} AS mean
    FROM {DATED_WEEKLY_TOTALS} GROUP BY number)
SELECT best.number AS max_month, best.mean AS max_performance,
       worst.number AS min_month, worst.mean AS min_performance
FROM months best, months worst
WHERE best.mean = (SELECT max(mean) FROM months) AND worst.mean = (SELECT min(mean) FROM months)"""

CPI_LIFT_SUMMARY = f"SELECT {SPREAD} FROM {build_factor_lifts_query('cpi')}"

LAST_TWO_WEEKS = f"""
SELECT store, last_week, last_week_sales, this_week, this_week_sales,
       CAST(this_week - last_week AS INT) AS days_apart
FROM ({NEXT_WEEK_FORECAST})"""

WEEK_ON_WEEK_CHANGE = f"""
SELECT store, real_date, {round_half_up("total")} AS weekly_sales,
       {round_half_up(pct_change("total", "previous"), 6)} AS percent_change
FROM {DATED_WEEKLY_TOTALS}
LEFT JOIN (SELECT store, real_date + 7 AS real_date, total AS previous FROM {DATED_WEEKLY_TOTALS})
USING (store, real_date)"""

PAST_FORECASTS = f"""
SELECT store, real_date, {round_half_up("total")} AS weekly_sales,
       {round_half_up("2 * total - previous")} AS next_week_sales
FROM {_WEEKS_WITH_PREVIOUS_TOTAL}"""
