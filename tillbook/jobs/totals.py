"""Maintain store-week totals incrementally, without re-aggregating the full history."""

from pyspark.sql import DataFrame

from tillbook.functions.numbers import cents_to_rounded_amount
from tillbook.operators.weeks import STORE_WEEK, sum_by_key, week_totals
from tillbook.schemas import SALES
from tillbook.sources.layouts import Layout
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Batch
from tillbook.sources.warehouse import Warehouse

WEEK_TOTALS = "week_totals"
REPORT_WEEKS = "report_weeks"


def _aggregate_week_totals(sales: DataFrame) -> DataFrame:
    return week_totals(sales).select(*STORE_WEEK, "row_count", "cents")


def build_totals(warehouse: Warehouse, sales: DataFrame) -> None:
    """Rebuild the totals table from the full sales history. Cents are stored unrounded."""
    warehouse.table(WEEK_TOTALS).overwrite(_aggregate_week_totals(sales), Layout.MONTH)


def add_to_totals(warehouse: Warehouse, new_sales: DataFrame, batch: Batch) -> None:
    """Idempotently add a sales batch to the totals, rewriting only affected month partitions."""
    table = warehouse.ensure(
        WEEK_TOTALS, _aggregate_week_totals(new_sales).schema, Layout.MONTH
    )
    if not table.has_taken(batch):
        new_totals = materialize(_aggregate_week_totals(new_sales))
        months = table.periods_of(new_totals)
        table.rewrite(
            lambda existing: sum_by_key(existing.unionByName(new_totals)), months, batch
        )


def refresh_week_totals(warehouse: Warehouse) -> DataFrame:
    """Refresh ``REPORT_WEEKS`` and return its weekly sales totals, including holiday sums.

    Only month partitions whose sales changed since the last call are recomputed, regardless of
    which job changed them.
    """
    sales = warehouse.core_table(SALES)
    sales.settle()
    totals = warehouse.ensure(
        REPORT_WEEKS, week_totals(sales.read(())).schema, Layout.MONTH
    )
    version, months = sales.changes_since(totals.last_taken(SALES), Layout.MONTH)
    totals.rewrite(
        lambda _: week_totals(sales.read(months)), months, Batch(SALES, version)
    )
    return totals.read()


def read_totals(warehouse: Warehouse) -> DataFrame:
    """Read the stored totals, converting cents to rounded amounts."""
    totals = warehouse.read(WEEK_TOTALS)
    return totals.select(
        *STORE_WEEK, "row_count", cents_to_rounded_amount().alias("weekly_sales")
    )
