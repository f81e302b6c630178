"""Layouts that split a table into partitions that can be read and rewritten independently."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_week_date

PARTITION_COLUMN = "period"

# Partition value for rows with a null or unparseable date.
UNDATED_PARTITION = 0

NUM_STORE_BUCKETS = 32


class Layout(StrEnum):
    """A table's partitioning scheme.

    Partition values (periods) are integers: 2023 for a year, 202306 for a month. The date range
    bounds their cardinality. ``STORE`` instead hashes by store into ``NUM_STORE_BUCKETS`` buckets.
    """

    FLAT = "flat"
    YEAR = "year"
    MONTH = "month"
    ISSUE_MONTH = "issue_month"
    STORE = "store"

    @property
    def column(self) -> str | None:
        """The source column from which the partition value is derived."""
        columns = {
            Layout.FLAT: None,
            Layout.ISSUE_MONTH: "issue_date",
            Layout.STORE: "store",
        }
        return columns.get(self, "week_date")

    def period(self) -> Column:
        """Return the expression that computes a row's partition value."""
        source_col = F.col(self.column)
        if self is Layout.STORE:
            return F.pmod(F.hash(source_col), F.lit(NUM_STORE_BUCKETS))
        date = source_col if self is Layout.ISSUE_MONTH else parse_week_date(source_col)
        value = (
            F.year(date) if self is Layout.YEAR else F.year(date) * 100 + F.month(date)
        )
        return F.coalesce(value, F.lit(UNDATED_PARTITION))

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the partition column if the layout is partitioned."""
        return (
            df
            if self is Layout.FLAT
            else df.withColumn(PARTITION_COLUMN, self.period())
        )

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance for a partitioned write: split large partitions and coalesce small ones."""
        return (
            df
            if self is Layout.FLAT
            else self.labelled(df).hint("rebalance", PARTITION_COLUMN)
        )
