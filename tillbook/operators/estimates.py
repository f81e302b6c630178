"""Estimates from mergeable sketches, using one scan and a shuffle size independent of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.operators.weeks import with_real_date

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_amount_quantiles(sales: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate sales amount quantiles per department, accurate to within ``rank_error``."""
    sketch = F.percentile_approx(
        "weekly_sales", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        sales.filter(known("weekly_sales"))
        .groupBy("dept")
        .agg(F.count("*").alias("value_count"), sketch.alias("quantiles"))
        .select(
            "dept",
            "value_count",
            *[
                F.get("quantiles", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def active_stores(sales: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimate the distinct stores with positive sales per department, by month and overall.

    Overall rows have a null ``month_start``. The estimate depends only on the set of stores, so
    duplicate rows do not affect it.
    """
    positive_sales = with_real_date(
        sales.filter(known("store", "dept") & (F.col("weekly_sales") > 0))
    )
    monthly = positive_sales.withColumn("month_start", F.trunc("real_date", "month"))
    return monthly.groupingSets(
        [["dept", "month_start"], ["dept"]], "dept", "month_start"
    ).agg(
        F.count("*").alias("row_count"),
        F.approx_count_distinct("store", relative_error).alias("active_stores"),
    )
