"""Versioned sales history (SCD Type 2), with a validity interval for each version."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import cents_to_rounded_amount, to_cents
from tillbook.operators.merges import SALES_KEY, has_sales_key
from tillbook.operators.ranking import with_rows_before

_VERSION_COLUMNS = ("version", "correction_id", "valid_from", "valid_to", "row_count")


def sales_versions(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per key and ``version``: 0 for the original sales, then one per correction.

    A version is valid from its correction's issue time until the next one's, exclusive; null means
    unbounded. Corrections with incomplete keys are ignored, and redelivered ones are deduplicated.
    """
    valid_corrections = corrections.filter(has_sales_key()).distinct()
    versions = _initial_versions(sales, valid_corrections).unionByName(
        _corrected_versions(valid_corrections), allowMissingColumns=True
    )
    return versions.select(
        *SALES_KEY, *_VERSION_COLUMNS, cents_to_rounded_amount().alias("weekly_sales")
    )


def snapshot_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at timezone-naive ``as_of``, excluding keys that had no rows."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.coalesce(F.col("valid_from") <= as_of_ts, F.lit(True))
    not_expired = F.coalesce(as_of_ts < F.col("valid_to"), F.lit(True))
    return versions.filter(has_started & not_expired & (F.col("row_count") > 0))


def _initial_versions(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build version 0. Unioning correction timestamps with the sales avoids joining the sales."""
    original_sales = sales.select(
        *SALES_KEY, to_cents().alias("cents"), F.lit(True).alias("posted")
    )
    return (
        original_sales.unionByName(
            corrections.select(*SALES_KEY, "issued_at"), allowMissingColumns=True
        )
        .groupBy(*SALES_KEY)
        .agg(
            F.lit(0).alias("version"),
            F.min("issued_at").alias("valid_to"),
            F.count("posted").alias("row_count"),
            F.sum("cents").alias("cents"),
        )
    )


def _corrected_versions(corrections: DataFrame) -> DataFrame:
    """Build versions 1 and up. Numbering uses sorted ranges to scale to any number per key."""
    order_by = [F.col("issued_at"), F.col("correction_id")]
    keyed = corrections.withColumn("key", F.struct(*SALES_KEY))
    numbered = with_rows_before(keyed, "key", order_by, F.lit(1))
    not_void = ~F.col("is_void")
    previous_version = F.col("rows_before").cast("int")
    end_times = numbered.select(
        "key", previous_version.alias("version"), F.col("issued_at").alias("valid_to")
    )
    versions = numbered.withColumn("version", previous_version + 1)
    return versions.join(end_times, ["key", "version"], "left").select(
        *SALES_KEY,
        "version",
        "correction_id",
        F.col("issued_at").alias("valid_from"),
        "valid_to",
        not_void.cast("long").alias("row_count"),
        F.when(not_void, to_cents()).alias("cents"),
    )
