"""Ingestion of manual sales entries into the warehouse."""

from pyspark.sql import DataFrame

from tillbook.operators.entries import (
    accepted_entries,
    validate_entries,
    rejected_entries,
)
from tillbook.schemas import SALES
from tillbook.session import run_actions_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Batch, Table
from tillbook.sources.warehouse import Warehouse

REJECTED_ENTRIES = "rejected_entries"


def ingest_entries(
    warehouse: Warehouse,
    entries: DataFrame,
    batch: Batch | None = None,
    into: Table | None = None,
) -> DataFrame:
    """Append valid entries to the sales table (or ``into``) and quarantine invalid ones.

    Returns every entry with its validation result. Entries are parsed once and reused for both
    writes and the return value.
    """
    validated = materialize(validate_entries(entries))
    target_table = into or warehouse.core_table(SALES)
    run_actions_concurrently(
        warehouse.spark,
        lambda: target_table.append(accepted_entries(validated), batch),
        lambda: quarantine_rejected_entries(warehouse, validated, batch),
    )
    return validated


def quarantine_rejected_entries(
    warehouse: Warehouse, validated: DataFrame, batch: Batch | None
) -> None:
    """Append entries that failed validation to ``REJECTED_ENTRIES``."""
    rejected = rejected_entries(validated)
    warehouse.ensure(REJECTED_ENTRIES, rejected.schema).append(rejected, batch)
