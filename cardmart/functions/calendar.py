"""Calendar expressions. Timestamps are wall-clock times, so none of these depend on a time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    month,
    split,
    to_date,
    trunc,
    weekday,
    when,
    year,
)

# Full month and weekday names per locale; weeks start on Monday.
MONTH_NAMES = {
    "en": "January February March April May June July August September October November December",
    "pt_BR": "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro",
}
WEEKDAY_NAMES = {
    "en": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday",
    "pt_BR": "Segunda-feira Terça-feira Quarta-feira Quinta-feira Sexta-feira Sábado Domingo",
}


def timestamp_ntz_literal(moment: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def trunc_to_month(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def month_index(moment: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(moment) * 12 + month(moment)


def semester(moment: Column | str) -> Column:
    return when(month(moment) <= 6, 1).otherwise(2)


def iso_weekday(moment: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(moment) + 1


def is_weekend(moment: Column | str) -> Column:
    return weekday(moment) >= 5


def month_name(moment: Column | str, locale: str = "en") -> Column:
    return element_at(split(lit(MONTH_NAMES[locale]), " "), month(moment))


def weekday_name(moment: Column | str, locale: str = "en") -> Column:
    return element_at(split(lit(WEEKDAY_NAMES[locale]), " "), iso_weekday(moment))


def epoch_seconds(timestamp_col: str) -> Column:
    """Return wall-clock seconds since 1970-01-01 with microsecond precision. Every day counts as 86,400 seconds."""
    return (col(timestamp_col) - timestamp_ntz_literal(date(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
