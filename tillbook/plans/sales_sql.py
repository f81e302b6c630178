"""DuckDB SQL equivalents of ``tillbook.plans.sales``."""

from tillbook.plans.inputs_sql import (
    DATED_WEEKLY_TOTALS,
    NEWEST_FIRST,
    STORE_TYPES,
    TOTAL_SALES,
    WEEKLY_TOTALS,
    pct_change,
    build_ranked_weeks_query,
    real_date,
    round_half_up,
)

WEEKLY_STORE_SALES = f"""
SELECT store, week_date, real_date, {round_half_up("total")} AS weekly_sales FROM {WEEKLY_TOTALS}"""


def build_latest_weeks_query(n: int) -> str:
    """Build a query for each store's ``n`` latest weeks."""
    return f"""
SELECT store, seqnum, week_date, real_date, {round_half_up("total")} AS weekly_sales
FROM {build_ranked_weeks_query()} WHERE seqnum <= {n}"""


LATEST_WEEKS_PER_STORE = build_latest_weeks_query(2)

BROWSE_WEEKS_SORTED = f"""
SELECT CAST(row_number() OVER (ORDER BY store NULLS FIRST, {NEWEST_FIRST}) AS INT) AS row_no, *
FROM ({WEEKLY_STORE_SALES}) ORDER BY row_no LIMIT 2000"""

STORE_RANK_BY_AREA = f"""
WITH areas AS (
    SELECT * FROM stores WHERE store_size > 0
    QUALIFY row_number() OVER (
        PARTITION BY store ORDER BY store_size DESC, store_type NULLS LAST) = 1),
densities AS (
    SELECT store, store_type, store_size, {round_half_up("avg(total) / store_size", 6)} AS sales_per_area
    FROM {WEEKLY_TOTALS} JOIN areas USING (store) GROUP BY store, store_type, store_size)
SELECT *, CAST(rank() OVER (PARTITION BY store_type ORDER BY sales_per_area DESC) AS INT)
              AS type_rank
FROM densities WHERE sales_per_area IS NOT NULL"""

TOP_DEPARTMENTS_PER_STORE = f"""
WITH departments AS (
    SELECT store, dept, round({TOTAL_SALES}, 2) AS total FROM dept_sales
    WHERE store IS NOT NULL AND dept IS NOT NULL AND weekly_sales IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, sum(total) OVER (PARTITION BY store) AS whole,
           row_number() OVER (PARTITION BY store ORDER BY total DESC, dept) AS place
    FROM departments)
SELECT store, CAST(place AS INT) AS dept_rank, dept, {round_half_up("total")} AS total_sales,
       CASE WHEN whole > 0 THEN {round_half_up("100 * total / whole", 6)} END AS share_percent
FROM ranked WHERE place <= 3"""

SALES_ROLLUP = f"""
SELECT CAST(3 - grouping(store_type) - grouping(sales_year) - grouping(sales_month) AS INT)
           AS detail_level,
       store_type, sales_year, sales_month, count(*) AS row_count,
       count(DISTINCT store) AS store_count, {round_half_up(TOTAL_SALES)} AS total_sales
FROM (SELECT *, CAST(year({real_date()}) AS INT) AS sales_year,
             CAST(month({real_date()}) AS INT) AS sales_month
      FROM dept_sales LEFT JOIN {STORE_TYPES} USING (store))
GROUP BY ROLLUP (store_type, sales_year, sales_month) HAVING count(*) > 0"""

CHAIN_WEEKLY_TREND = f"""
WITH dates AS (
    SELECT {real_date()} AS real_date, count(DISTINCT store) AS store_count,
           round({TOTAL_SALES}, 2) AS total
    FROM dept_sales WHERE weekly_sales IS NOT NULL AND real_date IS NOT NULL GROUP BY ALL)
SELECT d.real_date, d.store_count, {round_half_up("d.total")} AS total_sales,
       {round_half_up(pct_change("d.total", "p.total"), 6)} AS percent_change,
       {round_half_up("2 * d.total - p.total")} AS next_week_sales
FROM dates d LEFT JOIN dates p ON p.real_date = d.real_date - 7"""

SAME_STORE_GROWTH = f"""
WITH sums AS (
    SELECT d.real_date, count(*) AS store_count,
           round(sum(d.total), 2) AS this_year, round(sum(p.total), 2) AS last_year
    FROM {DATED_WEEKLY_TOTALS} d
    JOIN {DATED_WEEKLY_TOTALS} p ON p.store = d.store AND p.real_date = d.real_date - 364
    GROUP BY d.real_date)
SELECT real_date, store_count, {round_half_up("this_year")} AS this_year_sales,
       {round_half_up("last_year")} AS last_year_sales,
       {round_half_up(pct_change("this_year", "last_year"), 6)} AS percent_change
FROM sums"""

STORE_MOVING_AVERAGE = f"""
SELECT store, real_date, cents / 100 AS weekly_sales,
       avg(cents) OVER (past RANGE INTERVAL 27 DAYS PRECEDING) / 100 AS avg_4_weeks,
       avg(cents) OVER (past RANGE INTERVAL 90 DAYS PRECEDING) / 100 AS avg_13_weeks,
       sum(cents) OVER (PARTITION BY store, year(real_date) ORDER BY real_date) / 100
           AS year_to_date
FROM (SELECT store, real_date, round(cents) AS cents FROM {DATED_WEEKLY_TOTALS})
WINDOW past AS (PARTITION BY store ORDER BY real_date)"""

_ITERATION_CTES = "".join(f""",
stores_{n} AS (
    SELECT store, avg(y - effect) AS effect FROM logs JOIN dates_{n - 1} USING (real_date)
    GROUP BY store),
dates_{n} AS (
    SELECT real_date, avg(y - effect) AS effect FROM logs JOIN stores_{n} USING (store)
    GROUP BY real_date)""" for n in range(1, 11))

SEASON_ADJUSTED_STORE_LEVEL = f"""
WITH logs AS MATERIALIZED (
    SELECT store, real_date, ln({round_half_up("total")}) AS y FROM {DATED_WEEKLY_TOTALS}
    WHERE round(total, 2) > 0),
dates_0 AS (SELECT DISTINCT real_date, 0 AS effect FROM logs){_ITERATION_CTES}
SELECT store, count(*) AS week_count, exp(avg(y)) AS raw_level, exp(effect) AS adjusted_level
FROM logs JOIN stores_10 USING (store) GROUP BY store, effect"""
