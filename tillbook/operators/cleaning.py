"""Clean sales into one row per store, department and week, and report the rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.dates import parse_week_date
from tillbook.functions.numbers import cents_to_rounded_amount, to_cents
from tillbook.operators.weeks import STORE_DEPT, with_real_date

_REQUIRED_COLUMNS = (*STORE_DEPT, "weekly_sales")


def clean_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate and sum the postings for each key, counting distinct postings and duplicates.

    A week is a holiday week if any of its postings is flagged. Invalid values are not repaired.
    """
    distinct_postings = (
        with_real_date(sales.filter(known(*_REQUIRED_COLUMNS)))
        .groupBy(*_REQUIRED_COLUMNS, "real_date", "is_holiday")
        .agg(F.count("*").alias("copies"))
    )
    return distinct_postings.groupBy(*STORE_DEPT, "real_date").agg(
        cents_to_rounded_amount(F.sum(to_cents())).alias("weekly_sales"),
        F.bool_or("is_holiday").alias("is_holiday"),
        F.count("*").alias("posting_count"),
        F.sum(F.col("copies") - 1).alias("repeat_count"),
    )


def rejected_sales(sales: DataFrame) -> DataFrame:
    """Return the rows that ``clean_sales`` rejects, unchanged, with the first failure ``reason``."""
    return sales.withColumn("reason", _rejection_reason()).filter(known("reason"))


def _rejection_reason() -> Column:
    null_errors = (
        F.when(F.col(name).isNull(), f"{name} is missing") for name in _REQUIRED_COLUMNS
    )
    date_error = F.when(
        parse_week_date().isNull(), "week_date is not a real date written dd/MM/yyyy"
    )
    return F.coalesce(*null_errors, date_error)
