"""Parsers for the vendor's dates, numbers and identifiers. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    last_day,
    lit,
    replace,
    trim,
    try_to_date,
    when,
)

# Vendor dates look like 1dec2016 or 30DEC2016, and numbers like -.02, 5. or 9.5E-06.
DATE_FORMAT = "dMMMyyyy"
DATE_PATTERN = r"^[0-9]{1,2}[A-Za-z]{3}(?!0000)[0-9]{4}\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The vendor's missing-value markers, matched case-insensitively.
MISSING_PATTERN = r"(?i)^(|\.|NA|N/A|NaN|NULL|inf|-inf)\z"


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date, ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(trimmed.rlike(DATE_PATTERN), try_to_date(trimmed, DATE_FORMAT))


def parse_month_end(text: Column | str) -> Column:
    """Parse a date and return its month end, which is the date key of both panels."""
    return last_day(parse_date(text))


def coerce_number(text: Column | str) -> Column:
    """Parse a finite ASCII decimal number. A plain cast would also accept ``1d`` or ``NaN``."""
    trimmed = trim(text)
    value = trimmed.try_cast("double")
    return when(trimmed.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def is_missing(text: Column | str) -> Column:
    """Check whether a field is null, blank or a missing-value marker."""
    return coalesce(trim(text).rlike(MISSING_PATTERN), lit(True))


def legacy_number(text: Column | str) -> Column:
    """Parse a number with the legacy workaround for ``.05``: insert a zero before every decimal point.

    This turns 1.25 into 10.25. It is kept only to reproduce and reconcile earlier results.
    """
    return coerce_number(replace(text, lit("."), lit("0.")))


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse an identifier of 1 to ``max_digits`` ASCII digits as a long."""
    return when(text.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))
