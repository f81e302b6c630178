"""Curated tables for downstream consumers: clean sales and the sales version history."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillbook.operators.cleaning import clean_sales, rejected_sales
from tillbook.operators.history import sales_versions, snapshot_as_of
from tillbook.session import run_actions_concurrently
from tillbook.sources.warehouse import Warehouse

CLEAN_SALES = "clean_sales"
QUARANTINED_SALES = "quarantined_sales"
SALES_HISTORY = "sales_history"


def write_clean_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    """Overwrite ``CLEAN_SALES`` and ``QUARANTINED_SALES``, which together account for every row."""
    clean_table = warehouse.table(CLEAN_SALES)
    quarantine = warehouse.table(QUARANTINED_SALES)
    run_actions_concurrently(
        warehouse.spark,
        lambda: clean_table.overwrite(clean_sales(sales)),
        lambda: quarantine.overwrite(rejected_sales(sales).hint("rebalance")),
    )


def write_sales_history(
    warehouse: Warehouse, sales: DataFrame, corrections: DataFrame
) -> None:
    """Overwrite ``SALES_HISTORY`` with versions built from uncorrected sales and corrections."""
    warehouse.table(SALES_HISTORY).overwrite(sales_versions(sales, corrections))


def read_sales_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Read a point-in-time sales snapshot from the history table."""
    return snapshot_as_of(warehouse.read(SALES_HISTORY), as_of)
