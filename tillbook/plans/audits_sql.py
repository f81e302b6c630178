"""DuckDB reference queries for ``tillbook.plans.audits``."""

from tillbook.plans.inputs_sql import (
    CORRECTED_SALES,
    DATED_WEEKLY_TOTALS,
    WEEKLY_TOTALS,
    flag,
    forecasts,
    integer,
    number,
    real_date,
    round_half_up,
    weeks,
)

_ROW_CHECKS = {
    "null_store": "store IS NULL",
    "null_dept": "dept IS NULL",
    "null_amount": "weekly_sales IS NULL",
    "null_flag": "is_holiday IS NULL",
    "negative_amount": "weekly_sales < 0",
    "bad_date": f"{real_date()} IS NULL",
    "not_friday": f"dayname({real_date()}) <> 'Friday'",
    "unlisted_store": "store IS NOT NULL AND NOT EXISTS (FROM stores s WHERE s.store = d.store)",
}

_DUPLICATE_CHECKS = {"repeated_row": "*", "repeated_key": "store, dept, week_date"}

_FAILED_ROWS_SQL = {
    name: f"FROM dept_sales d WHERE {predicate}"
    for name, predicate in _ROW_CHECKS.items()
} | {
    name: f"SELECT {columns} FROM dept_sales EXCEPT ALL SELECT DISTINCT {columns} FROM dept_sales"
    for name, columns in _DUPLICATE_CHECKS.items()
}

AUDIT_SALES_QUALITY = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS failed_rows FROM ({query})"
    for name, query in _FAILED_ROWS_SQL.items()
)

_BAD_VALUE_PREDICATE = " OR ".join(
    rf"({field} NOT IN ('', '\N') AND {parse(field)} IS NULL)"
    for field, parse in {
        "f[1]": integer,
        "f[2]": integer,
        "f[4]": number,
        "f[5]": flag,
    }.items()
)

AUDIT_SALES_FILES = f"""
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (WHERE raw_line = '') AS blank_lines,
       count(*) FILTER (WHERE raw_line <> '' AND len(f) < 5) AS short_lines,
       count(*) FILTER (WHERE len(f) > 5) AS long_lines,
       count(*) FILTER (WHERE len(f) >= 5 AND {real_date("f[3]")} IS NULL) AS bad_date_lines,
       count(*) FILTER (WHERE len(f) >= 5 AND ({_BAD_VALUE_PREDICATE})) AS bad_value_lines
FROM (SELECT *, string_split(raw_line, ',') AS f FROM sales_file_lines)
GROUP BY file_name"""

AUDIT_STORE_WEEKS = """
WITH sold AS (
    SELECT store, week_date, count(DISTINCT is_holiday) AS flags,
           coalesce(bool_or(is_holiday), false) AS holiday
    FROM dept_sales GROUP BY ALL),
measured AS (
    SELECT store, week_date, count(*) AS readings, coalesce(bool_or(is_holiday), false) AS holiday
    FROM store_features GROUP BY ALL)
SELECT store, count(flags) AS sales_weeks,
       count(*) FILTER (WHERE readings IS NULL) AS unpaired_weeks,
       count(flags) FILTER (WHERE readings >= 2) AS doubled_weeks,
       count(*) FILTER (WHERE flags IS NULL) AS feature_only_weeks,
       count(*) FILTER (WHERE flags = 2) AS mixed_flag_weeks,
       count(*) FILTER (WHERE sold.holiday <> measured.holiday) AS flag_conflict_weeks
FROM sold FULL JOIN measured USING (store, week_date)
WHERE store IS NOT NULL AND week_date IS NOT NULL
GROUP BY store"""

MISSING_WEEK_GAPS = f"""
SELECT store, real_date + 7 AS first_missing, next_report - 7 AS last_missing,
       CAST((next_report - real_date) // 7 - 1 AS INT) AS weeks_missing
FROM (SELECT *, lead(real_date) OVER (PARTITION BY store ORDER BY real_date) AS next_report
      FROM {WEEKLY_TOTALS} WHERE store IS NOT NULL AND dayname(real_date) = 'Friday')
WHERE next_report - real_date > 7"""

UNUSUAL_STORE_WEEKS = f"""
WITH totals AS (SELECT store, real_date, round(cents) AS cents FROM {DATED_WEEKLY_TOTALS}),
middles AS (SELECT store, median(cents) AS middle FROM totals GROUP BY store HAVING count(*) >= 8),
spreads AS (
    SELECT store, middle, median(abs(cents - middle)) AS spread
    FROM totals JOIN middles USING (store) GROUP BY store, middle)
SELECT store, real_date, cents / 100 AS weekly_sales, middle / 100 AS median_sales,
       spread / 100 AS median_deviation
FROM totals JOIN spreads USING (store)
WHERE spread > 0 AND abs(cents - middle) > 5 * spread"""

SLIPPED_DECIMAL_POSTINGS = f"""
WITH compared AS (
    SELECT *, count(*) OVER rest AS others,
           log10(weekly_sales) - avg(log10(weekly_sales)) OVER rest AS gap,
           4 * greatest(stddev_pop(log10(weekly_sales)) OVER rest, 0.01) AS tolerance
    FROM dept_sales WHERE store IS NOT NULL AND dept IS NOT NULL AND weekly_sales > 0
    WINDOW rest AS (
        PARTITION BY store, dept
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT store, dept, week_date, weekly_sales, CAST(round(gap) AS INT) AS places_slipped,
       {round_half_up("weekly_sales / pow(10, round(gap))")} AS proposed_sales
FROM compared WHERE others >= 7 AND abs(gap) > tolerance AND abs(gap - round(gap)) <= tolerance"""


def _store_metric_joins(suffix: str, sales_relation: str) -> str:
    return f"""
LEFT JOIN (SELECT store, {round_half_up("avg(total)")} AS avg_sales_{suffix}
           FROM {weeks(sales=sales_relation)} GROUP BY store) USING (store)
LEFT JOIN (SELECT store, next_week_sales AS next_week_sales_{suffix}
           FROM ({forecasts(sales=sales_relation)})) USING (store)"""


CORRECTION_IMPACT = f"""
SELECT * FROM (
    SELECT store, count(*) FILTER (WHERE removed) AS removed_rows,
           count(*) FILTER (WHERE NOT removed) AS added_rows
    FROM (SELECT *, true AS removed FROM dept_sales
          UNION ALL SELECT *, false FROM {CORRECTED_SALES})
    SEMI JOIN sales_corrections USING (store, dept, week_date)
    GROUP BY store)
{_store_metric_joins("before", "dept_sales")}
{_store_metric_joins("after", CORRECTED_SALES)}"""
