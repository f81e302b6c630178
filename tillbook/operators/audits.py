"""Data quality checks that count defects which unconstrained tables allow and reports ignore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillbook.functions.columns import known
from tillbook.functions.dates import is_friday, parse_week_date
from tillbook.operators.merges import SALES_KEY
from tillbook.operators.stores import distinct_stores
from tillbook.operators.weeks import STORE_WEEK
from tillbook.sources.delimited import NULL_MARKER, parse_field, split_fields

SALES_CHECKS = (
    "null_store",
    "null_dept",
    "null_amount",
    "null_flag",
    "negative_amount",
    "bad_date",
    "not_friday",
    "unlisted_store",
    "repeated_row",
    "repeated_key",
)

LINE_CHECKS = (
    "blank_lines",
    "short_lines",
    "long_lines",
    "bad_date_lines",
    "bad_value_lines",
)


def audit_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Count ``failed_rows`` for each of ``SALES_CHECKS``. A row can fail multiple checks.

    A single scan is rolled up by distinct row, key, store and then the whole chain. Each check is
    evaluated at the coarsest possible grain, and every level is pre-aggregated before its shuffle.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")))

    distinct_rows = sales.groupBy(*sales.columns).agg(F.count("*").alias("rows"))
    key_checks = {
        "null_amount": count_rows_where(F.col("weekly_sales").isNull()),
        "null_flag": count_rows_where(F.col("is_holiday").isNull()),
        "negative_amount": count_rows_where(F.col("weekly_sales") < 0),
        "repeated_row": F.sum(F.col("rows") - 1),
    }
    store_checks = {
        "null_dept": count_rows_where(F.col("dept").isNull()),
        "bad_date": count_rows_where(F.col("real_date").isNull()),
        "not_friday": count_rows_where(~is_friday(F.col("real_date"))),
        "repeated_key": F.sum(F.col("rows") - 1),
    }
    chain_checks = {
        "null_store": count_rows_where(F.col("store").isNull()),
        "unlisted_store": count_rows_where(known("store") & F.col("listed").isNull()),
    }

    def aggregate_checks(
        counts: DataFrame, keys: tuple[str, ...], checks: dict[str, Column]
    ) -> DataFrame:
        prior_totals = {
            name: F.sum(name)
            for name in ("rows", *SALES_CHECKS)
            if name in counts.columns
        }
        return counts.groupBy(*keys).agg(
            *[c.alias(n) for n, c in (prior_totals | checks).items()]
        )

    by_key = aggregate_checks(distinct_rows, SALES_KEY, key_checks).withColumn(
        "real_date", parse_week_date()
    )
    store_lookup = distinct_stores(stores).withColumn("listed", F.lit(True))
    by_store = aggregate_checks(by_key, ("store",), store_checks).join(
        store_lookup, "store", "left"
    )
    chain_totals = aggregate_checks(by_store, (), chain_checks)
    return chain_totals.unpivot(
        [], list(SALES_CHECKS), "check_name", "failed_rows"
    ).fillna(0)


def audit_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count the lines per input file that loading into ``schema`` would pad, truncate or null."""
    return count_line_defects(with_line_defects(lines, schema))


def count_line_defects(lines: DataFrame) -> DataFrame:
    """Return each file's line count and its failure count for each of ``LINE_CHECKS``."""
    counts = (F.count_if(name).alias(name) for name in LINE_CHECKS)
    return lines.groupBy("file_name").agg(F.count("*").alias("line_count"), *counts)


def with_line_defects(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add a boolean column for each of ``LINE_CHECKS``."""
    num_columns, fields = len(schema), F.col("fields")
    is_blank = F.col("raw_line") == ""
    is_complete = F.size(fields) >= num_columns
    parse_failures = [
        ~F.get(fields, i).isin("", NULL_MARKER)
        & parse_field(F.get(fields, i), column).isNull()
        for i, column in enumerate(schema)
        if column.dataType != StringType()
    ]
    has_invalid_date = parse_week_date(
        F.get(fields, schema.names.index("week_date"))
    ).isNull()
    flags = (
        is_blank,
        ~is_blank & ~is_complete,
        F.size(fields) > num_columns,
        is_complete & has_invalid_date,
        is_complete & F.greatest(*parse_failures),
    )
    split_lines = lines.withColumn("fields", split_fields(num_columns))
    return split_lines.withColumns(dict(zip(LINE_CHECKS, flags, strict=True))).drop(
        "fields"
    )


def find_week_mismatches(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Count the weeks per store that lift reports drop, duplicate or split due to table mismatches.

    The two tables are unioned and grouped by week, which avoids a join and a sort.
    """

    def tag_source(df: DataFrame, is_sale: bool) -> DataFrame:
        valid_rows = df.filter(known(*STORE_WEEK))
        return valid_rows.select(
            *STORE_WEEK, "is_holiday", F.lit(is_sale).alias("is_sale")
        )

    is_sales_row = F.col("is_sale")
    is_holiday = F.col("is_holiday")
    weeks = (
        tag_source(sales, True)
        .union(tag_source(features, False))
        .groupBy(*STORE_WEEK)
        .agg(
            F.bool_or(is_sales_row).alias("sold"),
            F.count_if(~is_sales_row).alias("readings"),
            (F.count_if(is_sales_row & is_holiday) > 0).alias("sales_holiday"),
            (F.count_if(is_sales_row & ~is_holiday) > 0).alias("sales_ordinary"),
            (F.count_if(~is_sales_row & is_holiday) > 0).alias("features_holiday"),
        )
    )
    has_sales = F.col("sold")
    reading_count = F.col("readings")
    sales_holiday = F.col("sales_holiday")
    has_conflict = (
        has_sales & (reading_count > 0) & (sales_holiday != F.col("features_holiday"))
    )
    return weeks.groupBy("store").agg(
        F.count_if(has_sales).alias("sales_weeks"),
        F.count_if(has_sales & (reading_count == 0)).alias("unpaired_weeks"),
        F.count_if(has_sales & (reading_count > 1)).alias("doubled_weeks"),
        F.count_if(~has_sales).alias("feature_only_weeks"),
        F.count_if(sales_holiday & F.col("sales_ordinary")).alias("mixed_flag_weeks"),
        F.count_if(has_conflict).alias("flag_conflict_weeks"),
    )
