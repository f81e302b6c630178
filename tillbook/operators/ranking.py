"""Skew-resistant ranking and min/max operators that never shuffle a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.operators.joins import join_lookup
from tillbook.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a task sends at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows overall, with row numbers. Each task keeps only its top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def with_global_min_max(df: DataFrame, value_col: str) -> DataFrame:
    """Add the global max and min of ``value_col`` to every row as ``highest`` and ``lowest``."""
    bounds = df.agg(
        F.struct(F.max(value_col).alias("highest"), F.min(value_col).alias("lowest"))
    )
    # Expand the struct with inline so it stays a single subquery that Spark runs once.
    return df.select("*", F.inline(F.array(bounds.scalar())))


def with_rows_before(
    df: DataFrame, group_col: str, order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add ``rows_before``: the cumulative ``weight`` of the preceding rows in each group.

    ``order_by`` must define a total order. A plain window would sort a whole group in one task, so
    the data is range-partitioned evenly instead. Each row adds its running sum within the partition
    to the group's total weight in earlier partitions. Null keys form their own group.
    """

    def sum_preceding_weights(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_weight").over(running_window) - F.col("_weight")

    helper_cols = {
        "_group": F.struct(group_col),
        "_range": F.spark_partition_id(),
        "_weight": weight,
    }
    # Range bounds are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by).withColumns(helper_cols)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn(
            "_offset",
            sum_preceding_weights(Window.partitionBy("_group").orderBy("_range")),
        )
        .drop("_weight")
    )
    local_offset = sum_preceding_weights(
        Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    return partitioned.join(offsets, ["_group", "_range"]).select(
        *df.columns, (F.col("_offset") + local_offset).alias("rows_before")
    )


def rank_descending(
    df: DataFrame, group_col: str, value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a higher ``value_col``.

    Ties are pre-aggregated, so neither a large group nor a frequent value causes skew. Rows with a
    null value are dropped.
    """
    df = materialize(df.filter(known(value_col)))
    value_counts = df.groupBy(group_col, value_col).count()
    join_key = F.struct(group_col, value_col).alias("_tie")
    ranks = with_rows_before(
        value_counts, group_col, [F.desc(value_col)], F.col("count")
    ).select(join_key, (F.col("rows_before") + 1).cast("int").alias(rank_col))
    return join_lookup(df.select("*", join_key), ranks, ["_tie"], copies=1).drop("_tie")
