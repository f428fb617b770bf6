"""Parsers for the number and date formats used in Brazilian exports. Unparseable values become null.

Spark's casts are more lenient than the feed formats allow, so each cast is guarded by a regex. The regexes also
keep malformed values from reaching the casts, where each failure would incur the cost of an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, when

PLAIN_INTEGER = r"^\d{1,18}\z"
PLAIN_DECIMAL = r"^-?\d{1,13}(?:\.\d{1,2})?\z"
NUMBER = r"^\s*+[+-]?(?=\.?\d)\d*+\.?+\d*+(?:[eE][+-]?\d++)?\s*+\z"
NONZERO_NUMBER = r"^[^eE]*[1-9]"
# Matches 20 or more significant digits, which no 64-bit integer has.
EXCESS_PRECISION = r"^[^eE]*[1-9](?:\.?\d){18}[\d.]*[1-9]"

# day/month/year and hour:minute:second; only the year has a fixed number of digits.
DAY_FIRST_DATE = r"(\d{1,2})/(\d{1,2})/((?!0000)\d{4})"
TIME_OF_DAY = r"((?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)"


def whole_number(text: Column) -> Column:
    """Parse a whole number in any notation as a 64-bit integer. Accepts '007', ' 3.0' and '1e3', but not '1.5'."""
    exact_value = text.try_cast("decimal(38,19)")
    return (
        when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))
        .when(~text.rlike(f"^(?!{EXCESS_PRECISION}){NUMBER}"), None)
        .when(~text.rlike(NONZERO_NUMBER), 0)
        .when(
            (_approximate_value(text).try_cast("bigint") != 0) & (exact_value % 1 == 0),
            exact_value.try_cast("bigint"),
        )
    )


def amount(text: Column) -> Column:
    """Parse an amount such as '1.234,56', treating every dot as a thousands separator.

    The result is rounded to the cent, with ties rounded away from zero.
    """
    normalized = replace(replace(text, lit("."), lit("")), lit(","), lit("."))
    parsed_amount = normalized.try_cast("decimal(15,2)")
    magnitude = F.abs(_approximate_value(normalized))
    return (
        when(normalized.rlike(PLAIN_DECIMAL), parsed_amount)
        .when(~normalized.rlike(NUMBER), None)
        .when(magnitude < 0.001, 0)
        .when(magnitude < 1e14, parsed_amount)
    )


def day_first_date(text: Column) -> Column:
    """Parse a date such as '31/12/2025' or '1/2/2025'."""
    return _replace_if_matches(text, rf"^{DAY_FIRST_DATE}\z", "$3-$2-$1").try_cast(
        "date"
    )


def day_first_timestamp(text: Column) -> Column:
    """A wall-clock timestamp from '31/12/2025 23:59:59'. Seconds are required."""
    pattern = rf"^{DAY_FIRST_DATE} {TIME_OF_DAY}\z"
    return _replace_if_matches(text, pattern, "$3-$2-$1 $4").try_cast("timestamp_ntz")


def _approximate_value(number: Column) -> Column:
    """Cast to double for a range check before the decimal cast, which would fully expand an extreme exponent."""
    return number.try_cast("double")


def _replace_if_matches(text: Column, pattern: str, replacement: str) -> Column:
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
