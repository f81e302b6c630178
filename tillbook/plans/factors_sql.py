"""DuckDB reference queries for ``tillbook.plans.factors``."""

from tillbook.plans.inputs_sql import (
    HAS_MARKDOWN,
    SALES_WITH_FEATURES,
    STORE_TYPES,
    pct_change,
    to_decimal,
    build_factor_lifts_query,
    flag_above_mean,
    build_holiday_lifts_query,
    mean,
    real_date,
    round_half_up,
)
from tillbook.plans.reports_sql import SPREAD, build_store_lift_query
from tillbook.schemas import MARKDOWNS

_REPORTED = ("fuel_price", "temperature", "unemployment")
_FACTORS = ("temperature", "fuel_price", "cpi", "unemployment")

JOIN_SALES_FEATURES = f"""
SELECT store, week_date, {round_half_up("total")} AS weekly_sales, {", ".join(_FACTORS)} FROM {SALES_WITH_FEATURES}"""

HIGH_FACTOR_WEEKS = " UNION ALL ".join(
    f"""
SELECT store, week_date, '{factor}' AS factor, {factor} AS factor_value,
       avg({to_decimal(factor)}) OVER (PARTITION BY store) AS store_mean
FROM {flag_above_mean(factor)} WHERE store IS NOT NULL QUALIFY is_high"""
    for factor in _REPORTED
)

FILL_MISSING_FACTORS = f"""
WITH own AS (
    SELECT store, {real_date()} AS real_date,
           {", ".join(f"{mean(f)} AS own_{f}" for f in _FACTORS)}
    FROM store_features WHERE store IS NOT NULL AND real_date IS NOT NULL GROUP BY ALL),
filled AS (
    SELECT *, {", ".join(f"last_value(own_{f} IGNORE NULLS) OVER past AS {f}" for f in _FACTORS)}
    FROM own WINDOW past AS (PARTITION BY store ORDER BY real_date))
SELECT store, real_date, {", ".join(_FACTORS)},
       {" + ".join(f"CAST(own_{f} IS NULL AND {f} IS NOT NULL AS INT)" for f in _FACTORS)}
           AS carried_count
FROM filled"""

CPI_LIFT_BY_STORE = build_store_lift_query(build_factor_lifts_query("cpi"))

_SPENT = " + ".join(
    f"CASE WHEN {name} > 0 THEN {to_decimal(name)} ELSE 0 END" for name in MARKDOWNS
)

MARKDOWN_LIFT_BY_STORE = f"""
SELECT store, count(*) FILTER (WHERE promoted) AS promoted_weeks,
       {round_half_up(f"sum({_SPENT})")} AS markdown_total,
       {round_half_up(pct_change("avg(total) FILTER (WHERE promoted)", "avg(total)"), 6)} AS percent_change
FROM (SELECT *, {HAS_MARKDOWN} AS promoted FROM {SALES_WITH_FEATURES})
GROUP BY store HAVING bool_or(promoted)"""

FUEL_LIFT_BY_DEPT = f"""
SELECT dept, count(*) AS store_count, {SPREAD}
FROM {build_factor_lifts_query("fuel_price", "store, dept")} WHERE lift IS NOT NULL GROUP BY dept"""

HOLIDAY_LIFT_BY_DEPT = f"""
SELECT dept, count(*) AS store_count, {SPREAD}
FROM {build_holiday_lifts_query("store, dept")} WHERE lift IS NOT NULL GROUP BY dept"""

LIFT_SUMMARY_BY_STORE_TYPE = " UNION ALL ".join(f"""
SELECT store_type, '{factor}' AS factor, count(*) AS store_count,
       {round_half_up("avg(lift)", 6)} AS average_change
FROM {build_factor_lifts_query(factor)} LEFT JOIN {STORE_TYPES} USING (store)
WHERE lift IS NOT NULL GROUP BY store_type""" for factor in _REPORTED)

FUEL_PRICE_BAND_RESPONSE = f"""
SELECT floor(fuel_price * 4) / 4 AS band_from, count(*) AS week_count,
       count(DISTINCT store) AS store_count,
       {round_half_up("(avg(total / store_mean) - 1) * 100", 6)} AS percent_change
FROM (SELECT *, avg(total) OVER (PARTITION BY store) AS store_mean FROM {SALES_WITH_FEATURES})
WHERE total IS NOT NULL AND store_mean > 0 AND fuel_price IS NOT NULL
GROUP BY band_from"""

FACTOR_CORRELATIONS = " UNION ALL ".join(f"""
SELECT store, '{factor}' AS factor, count(x) AS pair_count,
       CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN {round_half_up("corr(x, y)", 6)} END AS correlation
FROM (SELECT store, CASE WHEN total IS NOT NULL THEN {factor} END AS x,
             CASE WHEN {factor} IS NOT NULL THEN {round_half_up("total")} END AS y
      FROM {SALES_WITH_FEATURES})
GROUP BY store""" for factor in _FACTORS)
