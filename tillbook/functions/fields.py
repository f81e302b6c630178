"""Strict parsing of string fields into typed values. Invalid input becomes null.

Spark's built-in casts are too lenient for financial data: they trim whitespace, read ``yes`` as
true and accept ``1d`` or ``NaN`` as numbers. Each parser therefore validates the format first.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def equals_ignore_case(text: Column, expected: str) -> Column:
    """Check whether the text equals the ASCII string ``expected``, ignoring case."""
    return text.rlike(rf"^(?i:{re.escape(expected)})\z")


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return F.when(text.rlike(r"^(?i:true|false)\z"), text.try_cast("boolean"))
