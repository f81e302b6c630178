"""DuckDB reference queries for ``tillbook.plans.forecasts``."""

from tillbook.plans.inputs_sql import DATED_WEEKLY_TOTALS, forecasts

DEPT_NEXT_WEEK_FORECAST = forecasts("store, dept")

FORECAST_BACKTEST = f"""
WITH errors AS (
    SELECT store, 2 * lag(cents) OVER past - lag(cents, 2) OVER past - cents AS miss,
           lag(cents) OVER past - cents AS naive_miss
    FROM {DATED_WEEKLY_TOTALS} WINDOW past AS (PARTITION BY store ORDER BY real_date))
SELECT store, count(*) AS tested_weeks, avg(abs(miss)) / 100 AS mean_abs_error,
       sqrt(avg(miss * miss)) / 100 AS root_mean_square_error,
       avg(abs(naive_miss)) / 100 AS naive_abs_error
FROM errors WHERE miss IS NOT NULL GROUP BY store"""

STORE_TREND_FORECAST = f"""
SELECT store, count(*) AS week_count, 7 * regr_slope(total, days) AS weekly_slope,
       max(real_date) + 7 AS next_week, regr_intercept(total, days) AS next_week_sales
FROM (SELECT *, real_date - max(real_date) OVER (PARTITION BY store) - 7 AS days
      FROM {DATED_WEEKLY_TOTALS})
GROUP BY store HAVING count(*) >= 2"""

SMOOTHED_TREND_FORECAST = f"""
WITH RECURSIVE history AS MATERIALIZED (
    SELECT store, real_date, cents AS y, cents - lag(cents) OVER past AS step,
           row_number() OVER past AS n
    FROM {DATED_WEEKLY_TOTALS} WINDOW past AS (PARTITION BY store ORDER BY real_date)),
smoothed (store, n, real_date, level, trend) AS (
    SELECT store, n, real_date, y, step FROM history WHERE n = 2
    UNION ALL
    SELECT h.store, h.n, h.real_date, 0.5 * y + 0.5 * (level + trend),
           0.1 * (0.5 * y + 0.5 * (level + trend) - level) + 0.9 * trend
    FROM smoothed s JOIN history h ON h.store = s.store AND h.n = s.n + 1),
ends AS (SELECT * FROM smoothed QUALIFY n = max(n) OVER (PARTITION BY store))
SELECT store, weeks_ahead, real_date + 7 * weeks_ahead AS forecast_date,
       (level + weeks_ahead * trend) / 100 AS forecast_sales
FROM (SELECT *, unnest([1, 2, 3, 4]) AS weeks_ahead FROM ends)"""
