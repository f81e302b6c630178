"""Table names and schemas. Every column is nullable, and no key constraints are enforced."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_FLAG = BooleanType()
_INTEGER = LongType()
_NUMBER = DoubleType()
_TEXT, _TIME = StringType(), TimestampNTZType()

SALES = "dept_sales"
FEATURES = "store_features"
STORES = "stores"
ACCOUNTS = "accounts"

SALES_LINES = "sales_file_lines"
FEATURES_LINES = "features_file_lines"
STORES_LINES = "stores_file_lines"
ENTRIES = "sale_entries"
CORRECTIONS = "sales_corrections"
ACCOUNT_REQUESTS = "account_requests"
LOGIN_ATTEMPTS = "login_attempts"
ADHOC_QUERIES = "adhoc_queries"

MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")

# Maximum length of each stored string column, in characters.
TEXT_WIDTHS = {"week_date": 255, "store_type": 1, "login": 255, "credential": 255}


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_FILE_LINES_SCHEMA = _build_schema(line_id=_INTEGER, file_name=_TEXT, raw_line=_TEXT)

# Column order in the first four schemas matches the field order of the source files.
SCHEMAS = {
    SALES: _build_schema(
        store=_INTEGER,
        dept=_INTEGER,
        week_date=_TEXT,
        weekly_sales=_NUMBER,
        is_holiday=_FLAG,
    ),
    FEATURES: _build_schema(
        store=_INTEGER,
        week_date=_TEXT,
        temperature=_NUMBER,
        fuel_price=_NUMBER,
        **dict.fromkeys(MARKDOWNS, _NUMBER),
        cpi=_NUMBER,
        unemployment=_NUMBER,
        is_holiday=_FLAG,
    ),
    STORES: _build_schema(store=_INTEGER, store_type=_TEXT, store_size=_INTEGER),
    ACCOUNTS: _build_schema(login=_TEXT, credential=_TEXT, is_admin=_FLAG),
    SALES_LINES: _FILE_LINES_SCHEMA,
    FEATURES_LINES: _FILE_LINES_SCHEMA,
    STORES_LINES: _FILE_LINES_SCHEMA,
    ENTRIES: _build_schema(
        entry_id=_INTEGER, entered_at=_TIME, entered_by=_TEXT, entry_text=_TEXT
    ),
    CORRECTIONS: _build_schema(
        correction_id=_INTEGER,
        issued_at=_TIME,
        store=_INTEGER,
        dept=_INTEGER,
        week_date=_TEXT,
        weekly_sales=_NUMBER,
        is_holiday=_FLAG,
        is_void=_FLAG,
    ),
    ACCOUNT_REQUESTS: _build_schema(
        request_id=_INTEGER,
        requested_at=_TIME,
        requested_by=_TEXT,
        request_kind=_TEXT,
        login=_TEXT,
        credential=_TEXT,
        credential_repeat=_TEXT,
    ),
    LOGIN_ATTEMPTS: _build_schema(
        attempt_id=_INTEGER, attempted_at=_TIME, login=_TEXT, credential=_TEXT
    ),
    ADHOC_QUERIES: _build_schema(query_id=_INTEGER, query_text=_TEXT),
}
