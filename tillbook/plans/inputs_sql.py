"""SQL fragments shared by the DuckDB reference queries.

The queries implement the definitions directly, using plain joins and decimal arithmetic, to stay
independent of the optimizations in the Spark code.
"""

from tillbook.schemas import MARKDOWNS, TEXT_WIDTHS

FEATURE_COLUMNS = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")


def to_decimal(expr: str) -> str:
    """Return SQL that casts a double to a decimal so that sums are exact."""
    return f"CAST({expr} AS DECIMAL(30, 6))"


def mean(expr: str) -> str:
    """Return SQL for a decimal mean, preserving full precision when all values are equal."""
    return f"if(min({expr}) = max({expr}), min({expr}), avg({to_decimal(expr)}))"


def round_half_up(expr: str, scale: int = 2) -> str:
    """Return SQL that rounds half away from zero in decimal, then casts to a double."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, {scale + 6})), {scale}) AS DOUBLE)"


def pct_change(value: str, baseline: str) -> str:
    """Return SQL for the percent change from ``baseline`` to ``value``."""
    return f"(({value}) / nullif({baseline}, 0) - 1) * 100"


def real_date(text: str = "week_date") -> str:
    """Return SQL that strictly parses a dd/MM/yyyy date, yielding null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')"
        f" AND right({text}, 4) <> '0000' THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END"
    )


def integer(text: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null if invalid."""
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}')"
        f" AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"
    )


def flag(text: str) -> str:
    """Return SQL that parses a string as a boolean, yielding null if invalid."""
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def fits_text_widths(*columns: str) -> str:
    """Return SQL that checks columns against their length limits, ignoring trailing spaces."""
    lengths = {name: f"coalesce(length(rtrim({name}, ' ')), 0)" for name in columns}
    return " AND ".join(
        f"{length} <= {TEXT_WIDTHS[name]}" for name, length in lengths.items()
    )


TOTAL_SALES = f"sum({to_decimal('weekly_sales')})"
NEWEST_FIRST = "real_date DESC NULLS LAST, week_date DESC NULLS LAST"
HAS_MARKDOWN = f"coalesce({' OR '.join(f'{name} > 0' for name in MARKDOWNS)}, false)"


def weeks(keys: str = "store", sales: str = "dept_sales") -> str:
    """Build a subquery that sums sales by ``keys`` and raw ``week_date`` string."""
    return f"""(
    SELECT {keys}, week_date, {real_date()} AS real_date, {TOTAL_SALES} AS total
    FROM {sales} GROUP BY {keys}, week_date)"""


WEEKLY_TOTALS = weeks()

DATED_WEEKLY_TOTALS = f"""(
    SELECT store, real_date, total, CAST(total * 100 AS DOUBLE) AS cents FROM {WEEKLY_TOTALS}
    WHERE store IS NOT NULL AND real_date IS NOT NULL AND total IS NOT NULL)"""

SALES_WITH_FEATURES = (
    f"(SELECT * FROM {WEEKLY_TOTALS} JOIN store_features USING (store, week_date))"
)

STORE_TYPES = "(SELECT store, min(store_type) AS store_type FROM stores GROUP BY store)"


def flag_above_mean(factor: str, features: str = "store_features") -> str:
    """Build a subquery that adds ``is_high``, true where ``factor`` exceeds the store's mean."""
    return f"""(
    SELECT *, {to_decimal(factor)} * count({factor}) OVER own > sum({to_decimal(factor)}) OVER own AS is_high
    FROM {features} WINDOW own AS (PARTITION BY store))"""


def build_factor_lifts_query(
    factor: str,
    keys: str = "store",
    sales: str = "dept_sales",
    features: str = "store_features",
) -> str:
    """Build a sales lift subquery for keys with a sales week where ``factor`` exceeds its mean."""
    return f"""(
    SELECT {keys}, avg(total) AS baseline, avg(total) FILTER (WHERE is_high) AS chosen,
           {pct_change("chosen", "baseline")} AS lift
    FROM {weeks(keys, sales)} JOIN {flag_above_mean(factor, features)} USING (store, week_date)
    GROUP BY {keys} HAVING bool_or(is_high))"""


def build_holiday_lifts_query(keys: str = "store") -> str:
    """Build a holiday lift subquery for keys with a non-null store and at least one holiday row."""
    holiday_weeks = weeks(keys, "(SELECT * FROM dept_sales WHERE is_holiday)")
    join_condition = " AND ".join(
        f"a.{key} IS NOT DISTINCT FROM h.{key}" for key in keys.split(", ")
    )
    return f"""(
    SELECT a.*, chosen, {pct_change("chosen", "baseline")} AS lift
    FROM (SELECT {keys}, avg(total) AS baseline FROM {weeks(keys)} GROUP BY {keys}) a
    JOIN (SELECT {keys}, avg(total) AS chosen FROM {holiday_weeks} GROUP BY {keys}) h ON {join_condition}
    WHERE a.store IS NOT NULL)"""


def build_ranked_weeks_query(keys: str = "store", sales: str = "dept_sales") -> str:
    """Build a subquery that ranks each key's weekly totals by date, latest first."""
    return f"""(
    SELECT *, CAST(row_number() OVER (PARTITION BY {keys} ORDER BY {NEWEST_FIRST}) AS INT) AS seqnum
    FROM {weeks(keys, sales)})"""


def forecasts(keys: str = "store", sales: str = "dept_sales") -> str:
    """Build a query that extrapolates next week's sales from each key's latest two weeks."""
    return f"""
WITH numbered AS {build_ranked_weeks_query(keys, sales)}
SELECT {keys}, {round_half_up("earlier.total")} AS last_week_sales, earlier.real_date AS last_week,
       {round_half_up("later.total")} AS this_week_sales, later.real_date AS this_week,
       {round_half_up("2 * later.total - earlier.total")} AS next_week_sales
FROM numbered later JOIN numbered earlier USING ({keys})
WHERE later.seqnum = 1 AND earlier.seqnum = 2"""


def _fields(table_name: str) -> str:
    return f"(SELECT *, string_split(nullif(raw_line, ''), ',') AS f FROM {table_name})"


PARSED_SALES = rf"""(
    SELECT file_name, {integer("f[1]")} AS store, {integer("f[2]")} AS dept,
           left(nullif(f[3], '\N'), 255) AS week_date, {number("f[4]")} AS weekly_sales,
           {flag("f[5]")} AS is_holiday
    FROM {_fields("sales_file_lines")})"""

_FEATURE_FIELD_EXPRS = ", ".join(
    f"{number(f'f[{i}]')} AS {name}" for i, name in enumerate(FEATURE_COLUMNS, 3)
)

PARSED_FEATURES = rf"""(
    SELECT line_id, len(f) AS field_count, {integer("f[1]")} AS store,
           left(nullif(f[2], '\N'), 255) AS week_date, {_FEATURE_FIELD_EXPRS},
           {flag("f[12]")} AS is_holiday
    FROM {_fields("features_file_lines")})"""

PARSED_STORES = rf"""(
    SELECT {integer("f[1]")} AS store, left(nullif(f[2], '\N'), 1) AS store_type,
           {integer("f[3]")} AS store_size
    FROM {_fields("stores_file_lines")})"""

ACCEPTED_ENTRIES = f"""(
    SELECT * FROM (
        SELECT entry_id, {integer("t[1]")} AS store, {integer("t[2]")} AS dept, t[3] AS week_date,
               {number("t[4]")} AS weekly_sales, {flag("t[5]")} AS is_holiday
        FROM (SELECT entry_id, regexp_split_to_array(entry_text, '[ ,]+') AS t FROM sale_entries))
    WHERE COLUMNS(*) IS NOT NULL AND {real_date()} IS NOT NULL)"""

SALES_WITH_ENTRIES = f"""(
    SELECT * FROM dept_sales UNION ALL SELECT * EXCLUDE (entry_id) FROM {ACCEPTED_ENTRIES})"""

CORRECTED_SALES = """(
    WITH winners AS (
        SELECT * FROM sales_corrections
        WHERE store IS NOT NULL AND dept IS NOT NULL AND week_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY store, dept, week_date ORDER BY issued_at DESC, correction_id DESC) = 1)
    SELECT * FROM dept_sales ANTI JOIN winners USING (store, dept, week_date)
    UNION ALL
    SELECT store, dept, week_date, weekly_sales, is_holiday FROM winners WHERE NOT is_void)"""
