"""Drop derived tables when their source core table is reloaded."""

from collections.abc import Collection
from fnmatch import fnmatchcase

from tillbook.schemas import ACCOUNTS, FEATURES, SALES, STORES
from tillbook.sources.warehouse import CORE_TABLES, Warehouse

_LIFT_TABLE_PATTERNS = (
    "*_lift_by_store",
    "*_lift_summary",
    "live_*_lift",
    "live_*_lift_*",
)

# Glob patterns for the tables derived from each core table's rows or change history.
DERIVED_TABLES_BY_SOURCE = {
    SALES: (
        *(
            "applied_corrections",
            "keyless_corrections",
            "rejected_entries",
            "refused_dept_sales",
        ),
        *(
            "arrival_defects",
            "sales_file_defects",
            "row_counts",
            "week_totals",
            "report_weeks",
        ),
        *("clean_sales", "quarantined_sales", "sales_history"),
        *(
            "store_avg_sales",
            "best_worst_store",
            "next_week_forecast",
            *_LIFT_TABLE_PATTERNS,
        ),
        *("live_store_avg_sales*", "live_next_week_forecast*"),
    ),
    FEATURES: (
        "unusable_feature_lines",
        "refused_store_features",
        "row_counts",
        *_LIFT_TABLE_PATTERNS,
    ),
    STORES: ("refused_stores", "row_counts"),
    ACCOUNTS: ("refused_accounts", "refused_account_requests"),
}


def drop_derived_tables(warehouse: Warehouse, reloaded: Collection[str]) -> None:
    """Drop the tables derived from the reloaded core tables.

    If all four core tables are reloaded, every non-core table is dropped. Streams that maintain a
    dropped table will restart from scratch, as in a new warehouse.
    """
    is_full_reload = set(reloaded) >= set(CORE_TABLES)
    patterns = (
        ["*"]
        if is_full_reload
        else [p for name in reloaded for p in DERIVED_TABLES_BY_SOURCE[name]]
    )
    for name in warehouse.table_names():
        if name not in CORE_TABLES and any(
            fnmatchcase(name, pattern) for pattern in patterns
        ):
            warehouse.table(name).drop(if_present=True)
