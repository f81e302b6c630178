"""DuckDB reference queries for ``tillbook.plans.changes``."""

from tillbook.plans.inputs_sql import (
    ACCEPTED_ENTRIES,
    CORRECTED_SALES,
    PARSED_FEATURES,
    SALES_WITH_ENTRIES,
    TOTAL_SALES,
    to_decimal,
    flag,
    forecasts,
    integer,
    number,
    real_date,
    round_half_up,
)

INGEST_SALES_LINES = f"""
SELECT entry_id, store IS NOT NULL AS accepted, store, dept, week_date, weekly_sales, is_holiday,
       CASE WHEN t IS NULL THEN 'the entry has no text'
            WHEN len(t) < 5 THEN 'the entry has fewer than 5 values'
            WHEN {integer("t[1]")} IS NULL THEN 'store is not a whole number'
            WHEN {integer("t[2]")} IS NULL THEN 'dept is not a whole number'
            WHEN {real_date("t[3]")} IS NULL THEN 'week_date is not a real date written dd/MM/yyyy'
            WHEN {number("t[4]")} IS NULL THEN 'weekly_sales is not a finite number'
            WHEN {flag("t[5]")} IS NULL THEN 'is_holiday is not true or false' END AS reason
FROM (SELECT entry_id, regexp_split_to_array(entry_text, '[ ,]+') AS t FROM sale_entries)
LEFT JOIN {ACCEPTED_ENTRIES} USING (entry_id)"""

FORECAST_AFTER_ENTRIES = f"""
SELECT store, this_week, next_week_sales FROM ({forecasts(sales=SALES_WITH_ENTRIES)})"""

REFRESH_WEEKLY_TOTALS = f"""
SELECT store, week_date, count(*) AS row_count, {round_half_up(TOTAL_SALES)} AS weekly_sales
FROM {SALES_WITH_ENTRIES} GROUP BY store, week_date"""

APPLY_SALES_CORRECTIONS = f"SELECT * FROM {CORRECTED_SALES}"

MERGE_FEATURES_FILE = f"""
WITH winners AS (
    SELECT * EXCLUDE (line_id, field_count) FROM {PARSED_FEATURES}
    WHERE field_count >= 12 AND store IS NOT NULL AND {real_date()} IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY store, week_date))
SELECT * FROM store_features ANTI JOIN winners USING (store, week_date)
UNION ALL SELECT * FROM winners"""

DELETE_UNLISTED_STORE_SALES = """
SELECT * FROM dept_sales WHERE store IS NULL OR store IN (SELECT store FROM stores)"""

CLEAN_SALES_TABLE = f"""
SELECT store, dept, {real_date()} AS real_date, {round_half_up(TOTAL_SALES)} AS weekly_sales,
       max(is_holiday) AS is_holiday, count(*) AS posting_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeat_count
FROM (SELECT *, count(*) AS copies FROM dept_sales GROUP BY ALL)
WHERE store IS NOT NULL AND dept IS NOT NULL AND weekly_sales IS NOT NULL AND real_date IS NOT NULL
GROUP BY store, dept, real_date"""

SALES_VERSION_HISTORY = f"""
WITH issued AS (
    SELECT DISTINCT * FROM sales_corrections
    WHERE store IS NOT NULL AND dept IS NOT NULL AND week_date IS NOT NULL),
versions AS (
    SELECT store, dept, week_date, 0 AS version, count(*) AS row_count, {TOTAL_SALES} AS total
    FROM dept_sales GROUP BY ALL
    UNION ALL BY NAME
    SELECT DISTINCT store, dept, week_date, 0 AS version, 0 AS row_count
    FROM issued ANTI JOIN dept_sales USING (store, dept, week_date)
    UNION ALL BY NAME
    SELECT store, dept, week_date, correction_id, issued_at, if(is_void, 0, 1) AS row_count,
           if(is_void, NULL, {to_decimal("weekly_sales")}) AS total,
           row_number() OVER (
               PARTITION BY store, dept, week_date ORDER BY issued_at, correction_id) AS version
    FROM issued)
SELECT store, dept, week_date, CAST(version AS INT) AS version, correction_id,
       issued_at AS valid_from,
       lead(issued_at) OVER (PARTITION BY store, dept, week_date ORDER BY version) AS valid_to,
       row_count, {round_half_up("total")} AS weekly_sales
FROM versions"""
