"""Jobs that merge corrections into the sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.jobs.upkeep import replace_by_key
from tillbook.operators.joins import join_sparse
from tillbook.operators.merges import (
    SALES_KEY,
    corrected_keys,
    has_sales_key,
    latest_corrections,
    restated_sales,
    without_keys,
)
from tillbook.schemas import CORRECTIONS, SALES, SCHEMAS
from tillbook.session import run_actions_concurrently
from tillbook.sources.layouts import Layout
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Batch, Table
from tillbook.sources.warehouse import PENDING_CORRECTIONS, Warehouse

APPLIED_CORRECTIONS = "applied_corrections"
KEYLESS_CORRECTIONS = "keyless_corrections"


def apply_corrections(
    warehouse: Warehouse, corrections: DataFrame, batch: Batch | None = None
) -> None:
    """Merge corrections into the sales table, rewriting only the affected monthly partitions.

    The merge is idempotent, and a late-arriving correction never overwrites a newer one that has
    already been applied for the same key.
    """
    latest = get_new_latest_corrections(warehouse, corrections)
    sales = warehouse.core_table(SALES)
    replace_by_key(sales, corrected_keys(latest), restated_sales(latest), batch)
    record_applied_corrections(warehouse, latest, batch)


def defer_corrections(
    warehouse: Warehouse, corrections: DataFrame, batch: Batch
) -> None:
    """Merge-on-read variant of ``apply_corrections``: sales are rewritten only at compaction."""
    latest = get_new_latest_corrections(warehouse, corrections)
    _ensure_monthly_table(warehouse, PENDING_CORRECTIONS).append(
        latest.filter(has_sales_key()), batch
    )
    record_applied_corrections(warehouse, latest, batch)


def get_new_latest_corrections(
    warehouse: Warehouse, corrections: DataFrame
) -> DataFrame:
    """Return the latest correction per key, if it supersedes all those already applied.

    Reads only the ``APPLIED_CORRECTIONS`` partitions for the months being corrected.
    """
    incoming = materialize(latest_corrections(corrections))
    applied = _ensure_monthly_table(warehouse, APPLIED_CORRECTIONS)
    if not applied.periods():
        return incoming
    keys = corrected_keys(incoming)
    existing = join_sparse(
        applied.read(applied.periods_of(incoming)), keys, SALES_KEY, "left_semi"
    )
    # The "applied" flag is the final tiebreaker, so a redelivered correction is dropped.
    candidates = incoming.withColumn("applied", F.lit(False)).unionByName(
        existing.withColumn("applied", F.lit(True))
    )
    return materialize(
        latest_corrections(candidates).filter(~F.col("applied")).drop("applied")
    )


def record_applied_corrections(
    warehouse: Warehouse, winners: DataFrame, batch: Batch | None = None
) -> None:
    """Record corrections after they take effect. If the job fails earlier, a rerun retries them.

    They are appended to ``APPLIED_CORRECTIONS``, or ``KEYLESS_CORRECTIONS`` if the key is incomplete.
    """
    applied, quarantine = (
        _ensure_monthly_table(warehouse, n)
        for n in (APPLIED_CORRECTIONS, KEYLESS_CORRECTIONS)
    )

    def quarantine_keyless(keyless: DataFrame) -> None:
        existing_ids = quarantine.read(quarantine.periods_of(keyless)).select(
            "correction_id"
        )
        quarantine.append(without_keys(keyless, existing_ids), batch)

    run_actions_concurrently(
        warehouse.spark,
        lambda: applied.append(winners.filter(has_sales_key()), batch),
        lambda: quarantine_keyless(winners.filter(~has_sales_key())),
    )


def _ensure_monthly_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.ensure(name, SCHEMAS[CORRECTIONS], Layout.MONTH)
