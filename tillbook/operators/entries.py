"""Parse manually entered sales rows: five values separated by one or more spaces or commas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once
from tillbook.functions.dates import parse_week_date
from tillbook.functions.fields import parse_flag, parse_integer, parse_number

_SEPARATOR = "[ ,]+"


def _valid_date_text(text: Column) -> Column:
    return F.when(parse_week_date(text).isNotNull(), text)


# Fields in input order, each with its parser and a description of the expected format.
_FIELD_PARSERS = {
    "store": (parse_integer, "a whole number"),
    "dept": (parse_integer, "a whole number"),
    "week_date": (_valid_date_text, "a real date written dd/MM/yyyy"),
    "weekly_sales": (parse_number, "a finite number"),
    "is_holiday": (parse_flag, "true or false"),
}


def lines_to_entries(lines: DataFrame, author: str) -> DataFrame:
    """Convert text lines to entries by ``author``, timestamped now. IDs are unique per file."""
    return lines.select(
        F.monotonically_increasing_id().alias("entry_id"),
        F.localtimestamp().alias("entered_at"),
        F.lit(author).alias("entered_by"),
        F.col("raw_line").alias("entry_text"),
    )


def validate_entries(entries: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag, the five parsed values and a rejection ``reason`` to each entry.

    Accepted entries have a null reason. Rejected entries have null values and report the first
    validation error. Any text after the fifth value is treated as a comment and ignored.
    """
    tokens = F.split("entry_text", _SEPARATOR, len(_FIELD_PARSERS) + 1)
    values = {
        name: parser(F.get("tokens", i))
        for i, (name, (parser, _)) in enumerate(_FIELD_PARSERS.items())
    }
    parsed_entries = entries.withColumn("tokens", tokens).select(
        "*", evaluate_once(**values)
    )
    reason = F.when(F.col("entry_text").isNull(), "the entry has no text").when(
        F.size("tokens") < len(_FIELD_PARSERS),
        f"the entry has fewer than {len(_FIELD_PARSERS)} values",
    )
    for name, (_, expected) in _FIELD_PARSERS.items():
        reason = reason.when(F.col(name).isNull(), f"{name} is not {expected}")
    is_accepted = F.col("reason").isNull()
    return parsed_entries.withColumn("reason", reason).select(
        *entries.columns,
        is_accepted.alias("accepted"),
        *[F.when(is_accepted, F.col(name)).alias(name) for name in _FIELD_PARSERS],
        "reason",
    )


def accepted_entries(validated_entries: DataFrame) -> DataFrame:
    """Return the accepted entries as sales rows, each with its ``entry_id``."""
    return validated_entries.filter("accepted").select("entry_id", *_FIELD_PARSERS)


def rejected_entries(validated_entries: DataFrame) -> DataFrame:
    """Return the rejected entries with their raw text and rejection reason."""
    return validated_entries.filter(~F.col("accepted")).drop(
        "accepted", *_FIELD_PARSERS
    )
