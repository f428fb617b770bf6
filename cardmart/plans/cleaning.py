"""Cleaning and type conversion for the three feeds.

Raw feeds consist of string columns plus `dat_lote`, the delivery date. Members and branches also have
`id_linha`, their position in the source, which is the tiebreaker for deduplication. Any number of deliveries
can be cleaned at once, and each is processed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, lit

from cardmart import columns as c
from cardmart.functions.parsing import (
    amount,
    day_first_date,
    day_first_timestamp,
    whole_number,
)
from cardmart.functions.text import (
    canonical,
    normalize,
    null_if_missing,
    strip,
    zero_pad,
)
from cardmart.operators.dedup import first_per_key, last_per_key
from cardmart.schema import FEEDS, Table
from cardmart.sources.warehouse import Warehouse

# The accepted spellings of the payment modes, in upper case. Anything else, such as '0', is invalid.
MODE_SPELLINGS = {
    "CRÉDITO": c.CREDIT,
    "CREDITO": c.CREDIT,
    "DÉBITO": c.DEBIT,
    "DEBITO": c.DEBIT,
}

# A column is cleaned the same way in every feed that has it. Strings are normalized, never discarded.
CLEANERS: dict[str, Callable[[Column], Column]] = {
    c.MEMBER_ID: strip,
    c.MEMBER_NAME: normalize,
    c.INCOME_BAND_DESCRIPTION: normalize,
    c.COOPERATIVE: partial(zero_pad, width=4),
    c.COOPERATIVE_NAME: normalize,
    c.BRANCH_NAME: normalize,
    c.CITY: normalize,
}
# The remaining columns are parsed. Values that fail to parse become null.
PARSERS: dict[str, Callable[[Column], Column]] = {
    c.JOIN_DATE: day_first_date,
    c.INCOME_BAND: whole_number,
    c.BRANCH_NUMBER: whole_number,
    c.ACCOUNT: whole_number,
    c.CARD: whole_number,
    c.TRANSACTION_TIME: day_first_timestamp,
    c.AMOUNT: amount,
    c.PAYMENT_MODE: partial(canonical, spellings=MODE_SPELLINGS),
}


@dataclass(frozen=True)
class Feeds:
    """One DataFrame per feed, or None if the feed is absent."""

    members: DataFrame | None = None
    branches: DataFrame | None = None
    transactions: DataFrame | None = None

    @classmethod
    def named(cls, dfs_by_name: Mapping[str, DataFrame]) -> Feeds:
        return cls(*map(dfs_by_name.get, FEEDS))

    @classmethod
    def raw(cls, source: Warehouse, *tables: Table) -> Feeds:
        """Read the raw feed tables from `source`, restricted to `tables` if given."""
        return cls.named(
            {
                name: source.read(table)
                for name, table in FEEDS.items()
                if table in tables or not tables
            }
        )

    def items(self) -> list[tuple[str, DataFrame]]:
        """Return (feed name, DataFrame) pairs for the feeds that are present."""
        feeds = zip(FEEDS, (self.members, self.branches, self.transactions))
        return [(name, df) for name, df in feeds if df is not None]

    def where(self, condition: Column) -> Feeds:
        return Feeds.named({name: df.where(condition) for name, df in self.items()})

    def deliveries(self) -> list[date]:
        """Return the sorted delivery dates. There is at most one delivery per calendar day."""
        batch_dates = (
            self.report(lambda _, df: df.select(c.BATCH_DATE))
            .select(c.BATCH_DATE)
            .distinct()
        )
        return sorted(batch_date for (batch_date,) in batch_dates.collect())

    def report(
        self, build_report: Callable[[Table, DataFrame], DataFrame]
    ) -> DataFrame:
        """Build a report for each feed and union the results, with the feed name in the `feed` column."""
        reports = [
            build_report(FEEDS[name], df).withColumn("feed", lit(name))
            for name, df in self.items()
        ]
        return reduce(DataFrame.union, reports)


@cache
def cleaned(name: str) -> Column:
    """Build the cleaning expression for a raw column.

    Only string columns are checked for missing-value markers, since the parsers already return null for them.
    """
    return (
        PARSERS[name](col(name))
        if name in PARSERS
        else CLEANERS[name](null_if_missing(name))
    )


def clean_values(raw_df: DataFrame) -> DataFrame:
    """Clean and cast every feed column of `raw_df`, row by row. Other columns pass through.

    Transactions get only this step and are not deduplicated: they have no key, so identical rows are separate
    purchases.
    """
    return raw_df.withColumns(
        {
            name: cleaned(name)
            for name in raw_df.columns
            if name in CLEANERS or name in PARSERS
        }
    )


def clean_members(raw_df: DataFrame) -> DataFrame:
    """Clean and deduplicate members per delivery, keeping the latest join date and, on ties, the first source row."""
    return last_per_key(
        clean_values(raw_df),
        [c.BATCH_DATE, c.MEMBER_ID],
        [c.JOIN_DATE, bitwise_not(c.LINE_ID)],
    )


def clean_branches(raw_df: DataFrame) -> DataFrame:
    """Clean and deduplicate branches per delivery, keeping the first source row."""
    return first_per_key(
        clean_values(raw_df), [c.BATCH_DATE, *c.BRANCH_KEY], [c.LINE_ID]
    )


def clean_feeds(raw: Feeds) -> Feeds:
    return Feeds(
        clean_members(raw.members),
        clean_branches(raw.branches),
        clean_values(raw.transactions),
    )


def extract_income_bands(members: DataFrame) -> DataFrame:
    """Extract the distinct income band codes and descriptions per delivery from cleaned members.

    Income bands have no feed of their own.
    """
    return (
        members.select(c.BATCH_DATE, c.INCOME_BAND, c.INCOME_BAND_DESCRIPTION)
        .dropna(subset=[c.INCOME_BAND])
        .distinct()
    )
