"""Weekly close job: stage, validate and commit new data, then republish the reports."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import to_cents
from tillbook.jobs.corrections import (
    KEYLESS_CORRECTIONS,
    get_new_latest_corrections,
    record_applied_corrections,
)
from tillbook.jobs.entries import REJECTED_ENTRIES, quarantine_rejected_entries
from tillbook.jobs.load import count_table_rows
from tillbook.jobs.publish import publish, publish_reports
from tillbook.jobs.restatements import (
    INVALID_FEATURE_LINES,
    merge_features,
    merge_store_list,
)
from tillbook.jobs.upkeep import replace_by_key
from tillbook.operators.audits import count_line_defects, audit_sales, with_line_defects
from tillbook.operators.entries import accepted_entries, validate_entries
from tillbook.operators.joins import join_sparse
from tillbook.operators.merges import (
    SALES_KEY,
    corrected_keys,
    restated_sales,
    without_keys,
)
from tillbook.schemas import FEATURES, SALES, SCHEMAS, STORES
from tillbook.session import run_actions_concurrently, create_small_df
from tillbook.sources.delimited import parse_lines
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Batch
from tillbook.sources.warehouse import Warehouse

ARRIVAL_DEFECTS = "arrival_defects"
FILE_DEFECTS = "sales_file_defects"

# Checks whose failure excludes a row from some report, and the share of new rows that may fail each.
BLOCKING_CHECKS = ("null_store", "null_amount", "bad_date")
MAX_DEFECT_SHARE = 0.1

# Relative tolerance: fractional cents are summed in floating point, in nondeterministic order.
_SUMMING_ERROR = 1e-12


class CloseRefusedError(RuntimeError):
    """Raised when validation fails. No table has changed; the close can be rerun on fixed input."""


@dataclass(frozen=True)
class CloseInputs:
    """Input data received since the last close."""

    sales_lines: DataFrame
    feature_lines: DataFrame
    store_lines: DataFrame
    entries: DataFrame
    corrections: DataFrame


def close_week(
    warehouse: Warehouse,
    close_id: str,
    inputs: CloseInputs,
    max_defect_share: float = MAX_DEFECT_SHARE,
) -> DataFrame:
    """Run the close ``close_id`` and return a summary of ``section``, ``name`` and ``row_count``.

    Nothing is committed unless each of ``BLOCKING_CHECKS`` fails for at most ``max_defect_share``
    of the new sales rows, and the merged months reconcile on row count and sales total. To resume
    an interrupted close, rerun it with the same ID and inputs; completed steps are skipped.

    Lines are parsed once, and the sales table is updated in a single write. That write and the
    reports' weekly totals cover only the affected months.
    """
    spark = warehouse.spark
    batch = Batch(f"close/{close_id}")
    lines, entries, corrections = run_actions_concurrently(
        spark,
        lambda: materialize(_parse_sales_lines(inputs.sales_lines)),
        lambda: materialize(validate_entries(inputs.entries)),
        lambda: get_new_latest_corrections(warehouse, inputs.corrections),
    )
    columns = SCHEMAS[SALES].names
    new_sales = lines.select(columns).union(accepted_entries(entries).select(columns))
    defects = _validate_new_sales(
        warehouse, new_sales, inputs.store_lines, max_defect_share
    )

    # Corrections also apply to sales rows in the same batch.
    keys = corrected_keys(corrections)
    rows_to_insert = without_keys(new_sales, keys).unionByName(
        restated_sales(corrections)
    )
    reconcile = partial(_reconcile, added=new_sales, winners=corrections)
    replace_by_key(
        warehouse.core_table(SALES), keys, rows_to_insert, batch, verify=reconcile
    )

    audits = {ARRIVAL_DEFECTS: defects, FILE_DEFECTS: count_line_defects(lines)}
    run_actions_concurrently(
        spark,
        lambda: merge_features(warehouse, inputs.feature_lines, batch),
        lambda: merge_store_list(warehouse, inputs.store_lines, batch),
        lambda: record_applied_corrections(warehouse, corrections, batch),
        lambda: quarantine_rejected_entries(warehouse, entries, batch),
        lambda: publish(warehouse, audits),
    )
    return _build_close_summary(warehouse, publish_reports(warehouse), defects)


def _parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into sales rows, keeping the source file name and defect flags."""
    flagged = with_line_defects(lines.select("file_name", "raw_line"), SCHEMAS[SALES])
    return parse_lines(flagged, SCHEMAS[SALES], keep=flagged.drop("raw_line").columns)


def _validate_new_sales(
    warehouse: Warehouse,
    added: DataFrame,
    store_lines: DataFrame,
    max_defect_share: float,
) -> DataFrame:
    """Return defect counts for the new sales, raising if a blocking check exceeds the threshold."""
    stores = (
        warehouse.core_table(STORES)
        .read()
        .union(parse_lines(store_lines, SCHEMAS[STORES]))
    )
    defects = audit_sales(added, stores)
    defect_counts, row_count = run_actions_concurrently(
        warehouse.spark, defects.collect, added.count
    )
    threshold = max_defect_share * row_count
    if failures := {
        name: n
        for name, n in defect_counts
        if name in BLOCKING_CHECKS and n > threshold
    }:
        raise CloseRefusedError(
            f"Too many of {row_count} new sales rows are defective: {failures}"
        )
    return create_small_df(warehouse.spark, defect_counts, defects.schema)


def _reconcile(
    stored: DataFrame, staged: DataFrame, added: DataFrame, winners: DataFrame
) -> None:
    """Check the staged row count and total cents against existing plus new sales after corrections.

    Expected totals are computed directly from the corrections, independently of the merge logic.
    """
    corrections = winners.dropna(subset=list(SALES_KEY))
    replaced_keys = corrections.select(*SALES_KEY, F.lit("replaced").alias("account"))
    source_rows = join_sparse(
        stored.unionByName(added), replaced_keys, SALES_KEY, "left"
    )
    amounts = (
        source_rows.select(
            F.coalesce("account", F.lit("expected")).alias("account"), "weekly_sales"
        )
        .union(
            corrections.filter(~F.col("is_void")).select(
                F.lit("expected"), "weekly_sales"
            )
        )
        .union(staged.select(F.lit("staged"), "weekly_sales"))
    )
    aggregates = F.count("*"), F.sum(to_cents()), F.sum(F.abs(to_cents()))
    totals = {
        row[0]: row[1:] for row in amounts.groupBy("account").agg(*aggregates).collect()
    }
    (expected_rows, expected_cents, abs_cents), (staged_rows, staged_cents, _) = (
        [value or 0 for value in totals.get(name, (0, 0, 0))]
        for name in ("expected", "staged")
    )
    if (
        expected_rows != staged_rows
        or abs(expected_cents - staged_cents) > _SUMMING_ERROR * abs_cents
    ):
        raise CloseRefusedError(
            f"The sales do not reconcile: {staged_rows} rows and {staged_cents} cents were staged,"
            f" but {expected_rows} rows and {expected_cents} cents are expected"
        )


def _build_close_summary(
    warehouse: Warehouse, reports: list[str], defects: DataFrame
) -> DataFrame:
    sections = {
        "table": [SALES, FEATURES, STORES],
        "set_aside": [REJECTED_ENTRIES, INVALID_FEATURE_LINES, KEYLESS_CORRECTIONS],
        "report": reports,
    }
    section = F.coalesce(
        *(F.when(F.col("name").isin(names), s) for s, names in sections.items())
    )
    row_counts = count_table_rows(
        warehouse, [name for names in sections.values() for name in names]
    )
    return row_counts.select(section.alias("section"), "*").union(
        defects.select(F.lit("arrival_defect"), "check_name", "failed_rows")
    )
