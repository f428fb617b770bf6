"""Calendar periods used as job parameters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, expr, lit, sequence

from cardmart.functions.calendar import timestamp_ntz_literal

# Default reporting day and year for the predefined queries.
REPORT_DAY = date(2026, 1, 15)
REPORT_YEAR = 2025


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is `months` after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period needs at least one day, got {self.start} to {self.end}"
            )

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @classmethod
    def months_before(cls, day: date, months: int = 3) -> Period:
        """Return the period spanning `months` full calendar months before the month of `day`."""
        return cls(shift_month(day, -months), shift_month(day, 0))

    @classmethod
    def runs(cls, days: Iterable[date]) -> list[Period]:
        """Merge consecutive days into the fewest periods that cover exactly `days`, in date order."""
        days, one_day = set(days), timedelta(days=1)
        ends = {day + one_day for day in days}
        return list(map(cls, sorted(days - ends), sorted(ends - days)))

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days

    @property
    def month_count(self) -> int:
        """The number of calendar months that overlap the period."""
        return (
            (self.last_day.year - self.start.year) * 12
            + self.last_day.month
            - self.start.month
            + 1
        )

    def covers(self, timestamp_col: str) -> Column:
        """Build a condition that matches timestamps within the period and supports predicate pushdown."""
        timestamp = col(timestamp_col)
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )

    def days(self) -> Column:
        """Return an array of the dates in the period."""
        return sequence(lit(self.start), date_sub(lit(self.end), 1))

    def months(self) -> Column:
        """Return an array with the first day of every month that overlaps the period."""
        first_month = lit(shift_month(self.start, 0))
        return sequence(
            first_month, date_sub(lit(self.end), 1), expr("INTERVAL 1 MONTH")
        )
