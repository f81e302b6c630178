"""Deletes and upserts by key, and deduplication to the latest record per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.dates import parse_week_date
from tillbook.operators.joins import DEFAULT_COPIES, join_sparse
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.weeks import STORE_WEEK
from tillbook.schemas import FEATURES, SALES, SCHEMAS
from tillbook.sources.delimited import parse_lines, split_fields

SALES_KEY = ("store", "dept", "week_date")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against the distinct ``keys``. Rows with a null key are kept.

    Single-column keys, such as a store or a login, can be skewed and are therefore salted.
    """
    salt_buckets = DEFAULT_COPIES if len(keys.columns) == 1 else 1
    return join_sparse(rows, keys, keys.columns, "left_anti", salt_buckets)


def has_sales_key() -> Column:
    """Check that a correction has a non-null store, department and week."""
    return known(*SALES_KEY)


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per key by ``issued_at``, breaking ties by highest ID.

    Corrections with an incomplete key do not supersede one another; each is kept once.
    """
    order_cols = ["issued_at", "correction_id"]
    value_cols = [
        name for name in corrections.columns if name not in (*order_cols, *SALES_KEY)
    ]
    keyless_id = F.when(~has_sales_key(), F.col("correction_id")).alias("keyless_id")
    return (
        corrections.groupBy(*SALES_KEY, keyless_id)
        .agg(F.max(F.struct(*order_cols, *value_cols)).alias("latest"))
        .select(*SALES_KEY, "latest.*")
        .select(*corrections.columns)
    )


def corrected_keys(winners: DataFrame) -> DataFrame:
    """Return the keys whose existing rows these corrections delete or replace."""
    return winners.filter(has_sales_key()).select(*SALES_KEY)


def restated_sales(winners: DataFrame) -> DataFrame:
    """Return the sales rows to insert: one per non-void correction with a complete key."""
    return winners.filter(has_sales_key() & ~F.col("is_void")).select(
        *SCHEMAS[SALES].names
    )


def corrected_sales(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest correction for each key, replacing or deleting that key's sales rows."""
    latest = latest_corrections(corrections)
    unchanged_sales = without_keys(sales, corrected_keys(latest))
    return unchanged_sales.unionByName(restated_sales(latest))


def validate_feature_lines(lines: DataFrame) -> DataFrame:
    """Parse raw feature lines into typed fields and add a rejection ``reason`` to invalid ones.

    These lines overwrite stored values, so unlike in a plain load they must have every field and a
    valid store and week.
    """
    field_count = len(SCHEMAS[FEATURES])
    reason = (
        F.when(
            F.size(split_fields(field_count)) < field_count,
            f"the line has fewer than {field_count} fields",
        )
        .when(F.col("store").isNull(), "store is not a whole number")
        .when(
            parse_week_date().isNull(),
            "week_date is not a real date written dd/MM/yyyy",
        )
    )
    return parse_lines(lines, SCHEMAS[FEATURES], keep=lines.columns).withColumn(
        "reason", reason
    )


def latest_features(validated_lines: DataFrame) -> DataFrame:
    """Deduplicate to one feature row per store and week, keeping the last valid line."""
    valid_lines = validated_lines.filter(F.col("reason").isNull())
    latest = top_n_per_group(valid_lines, STORE_WEEK, [F.desc("line_id")], 1, "place")
    return latest.select(*SCHEMAS[FEATURES].names)


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid feature lines in raw form, with the rejection reason."""
    return validated_lines.filter(known("reason")).drop(*SCHEMAS[FEATURES].names)
