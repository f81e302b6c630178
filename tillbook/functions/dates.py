"""Week date helpers. Dates are stored as strings and are valid only in exact dd/MM/yyyy format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7

_DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_FRIDAY = 4

# Regexes for malformed dates, mapped to their year-month-day replacements.
_LENIENT_DATE_PATTERNS = {
    rf'(?s)^[\s"]*{pattern}(?:[\s",].*)?\z': replacement
    for pattern, replacement in {
        r"(\d\d?)/(\d\d?)/([12]\d{3})": "$3-$2-$1",
        r"(\d\d?)/(\d\d?)/(\d\d)": "20$3-$2-$1",
        r"([12]\d{3})-(\d\d?)-(\d\d?)": "$1-$2-$3",
    }.items()
}


def parse_week_date(text: Column | str = "week_date") -> Column:
    """Parse a strict dd/MM/yyyy date, returning null for other formats and invalid dates.

    Casting the reordered string is twice as fast as a date formatter, and does not depend on the
    session's time zone or parser policy.
    """
    text = F.col(text) if isinstance(text, str) else text
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(_DAY_FIRST_PATTERN), iso_date.try_cast("date"))


def is_friday(date: Column) -> Column:
    """Check whether the date is a Friday, the day that identifies a trading week."""
    return F.weekday(date) == _FRIDAY


def nearest_friday(date: Column) -> Column:
    """Return the nearest Friday, at most three days before or after the date."""
    return F.next_day(F.date_sub(date, 4), "Friday")


def parse_week_date_lenient(text: Column) -> Column:
    """Try to parse a malformed date, or return null. Use only to suggest fixes, never in reports.

    Ignores surrounding whitespace, quotes and trailing text. Accepts unpadded numbers, year-first
    dates and two-digit years (interpreted as 20xx).
    """
    candidates = [
        F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))
        for pattern, replacement in _LENIENT_DATE_PATTERNS.items()
    ]
    return F.coalesce(*candidates).try_cast("date")
