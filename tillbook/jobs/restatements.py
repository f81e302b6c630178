"""Upsert restated data from feature files and updated store lists."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import known
from tillbook.jobs.upkeep import replace_by_key
from tillbook.operators.merges import (
    validate_feature_lines,
    latest_features,
    rejected_lines,
)
from tillbook.operators.stores import distinct_stores
from tillbook.operators.weeks import STORE_WEEK
from tillbook.schemas import FEATURES, SCHEMAS, STORES
from tillbook.session import run_actions_concurrently
from tillbook.sources.delimited import parse_lines
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Batch
from tillbook.sources.warehouse import Warehouse

INVALID_FEATURE_LINES = "unusable_feature_lines"


def merge_features(
    warehouse: Warehouse, lines: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert feature lines, replacing the provisional values of restated weeks.

    Lines are deduplicated by store-week, keeping the highest ``line_id``. Invalid lines go to a
    quarantine table. The merge is idempotent for both tables.
    """
    validated_df = materialize(validate_feature_lines(lines))
    invalid_df = rejected_lines(validated_df)
    quarantine = warehouse.ensure(INVALID_FEATURE_LINES, invalid_df.schema)

    def upsert() -> None:
        latest_df = materialize(latest_features(validated_df))
        replace_by_key(
            warehouse.core_table(FEATURES),
            latest_df.select(*STORE_WEEK),
            latest_df,
            batch,
        )

    run_actions_concurrently(
        warehouse.spark,
        upsert,
        lambda: quarantine.append(invalid_df.subtract(quarantine.read()), batch),
    )


def merge_store_list(
    warehouse: Warehouse, lines: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert an updated store list. Stores missing from the update are left unchanged."""
    updates_df = parse_lines(lines, SCHEMAS[STORES]).filter(known("store"))
    replace_by_key(
        warehouse.core_table(STORES), distinct_stores(updates_df), updates_df, batch
    )
