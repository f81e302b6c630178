"""DuckDB SQL equivalents of ``tillbook.plans.loads``."""

from tillbook.plans.inputs_sql import (
    PARSED_FEATURES,
    PARSED_SALES,
    PARSED_STORES,
    TOTAL_SALES,
    build_factor_lifts_query,
    fits_text_widths,
    round_half_up,
)
from tillbook.plans.reports_sql import build_store_lift_query
from tillbook.schemas import TEXT_WIDTHS

LOAD_SALES_FILE = f"SELECT * EXCLUDE (file_name) FROM {PARSED_SALES}"
LOAD_FEATURES_FILE = f"SELECT * EXCLUDE (line_id, field_count) FROM {PARSED_FEATURES}"
LOAD_STORES_FILE = f"SELECT * FROM {PARSED_STORES}"


def _build_width_check_query(
    table: str, new_rows_query: str, *text_columns: str
) -> str:
    truncated_exprs = (f"left({name}, {TEXT_WIDTHS[name]})" for name in text_columns)
    total_length = " + ".join(
        f"coalesce(length({expr}), 0)" for expr in truncated_exprs
    )
    return f"""
SELECT '{table}' AS table_name, count(*) FILTER (fitting) AS stored_rows,
       count(*) FILTER (NOT fitting) AS refused_rows,
       CAST(coalesce(sum({total_length}) FILTER (fitting), 0) AS BIGINT) AS text_length
FROM (SELECT *, {fits_text_widths(*text_columns)} AS fitting
      FROM (SELECT {", ".join(text_columns)} FROM {table} UNION ALL {new_rows_query}))"""


def _select_raw_field(lines_table: str, position: int) -> str:
    return rf"SELECT nullif(string_split(raw_line, ',')[{position}], '\N') FROM {lines_table}"


_REQUESTED_ACCOUNTS = """
SELECT login, credential FROM account_requests
WHERE upper(request_kind) = 'ADDUSER' AND credential = credential_repeat"""

APPEND_WITHIN_WIDTHS = " UNION ALL ".join(
    [
        _build_width_check_query(
            "dept_sales", _select_raw_field("sales_file_lines", 3), "week_date"
        ),
        _build_width_check_query(
            "store_features", _select_raw_field("features_file_lines", 2), "week_date"
        ),
        _build_width_check_query(
            "stores", _select_raw_field("stores_file_lines", 2), "store_type"
        ),
        _build_width_check_query(
            "accounts", _REQUESTED_ACCOUNTS, "login", "credential"
        ),
    ]
)

TABLE_COUNTS = """
SELECT (SELECT count(*) FROM store_features) AS feature_count,
       (SELECT count(*) FROM dept_sales) AS sale_count,
       (SELECT count(*) FROM stores) AS store_count"""

EXPORT_SALES_DELIMITED = "SELECT * FROM dept_sales"

REOPEN_WAREHOUSE = f"""
SELECT unnest(['loaded', 'reloaded']) AS stage, count(*) AS row_count,
       {round_half_up(TOTAL_SALES)} AS total_sales
FROM dept_sales
UNION ALL
SELECT unnest(['appended', 'reopened']), count(*), {round_half_up(TOTAL_SALES)}
FROM (SELECT * FROM dept_sales UNION ALL {LOAD_SALES_FILE})"""

PUBLISH_REPORTS_FROM_FILES = build_store_lift_query(
    build_factor_lifts_query("fuel_price", sales=PARSED_SALES, features=PARSED_FEATURES)
)
