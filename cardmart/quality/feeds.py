"""Feed quality checks: duplicate keys, orphans, column constraint violations, unparseable values and late data."""

from __future__ import annotations

from functools import reduce
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    isnotnull,
    isnull,
    last_day,
    lit,
    posexplode,
    sort_array,
    to_date,
    translate,
    when,
)

from cardmart import columns as c
from cardmart import schema as s
from cardmart.functions.calendar import trunc_to_month
from cardmart.functions.measures import count_and_volume
from cardmart.functions.text import null_if_missing
from cardmart.operators.constraints import (
    Rule,
    build_column_rules,
    count_nulls,
    count_foreign_key_values,
    find_duplicate_keys,
    find_violations,
)
from cardmart.plans.cleaning import PARSERS, Feeds, clean_values, cleaned
from cardmart.plans.validation import KNOWN_SINCE, Parents, is_orphan, get_known_keys
from cardmart.sources.warehouse import Warehouse

CLEANED_FIELDS = {
    s.RAW_MEMBERS: s.MEMBER_FIELDS,
    s.RAW_BRANCHES: s.BRANCH_FIELDS,
    s.RAW_TRANSACTIONS: s.TRANSACTION_FIELDS,
}


def profile_nulls(cleaned_feeds: Feeds) -> DataFrame:
    """Return null counts per delivery and feed for the columns that contain nulls after cleaning."""
    profile = cleaned_feeds.report(
        lambda feed, df: count_nulls(df, feed.columns, by=[c.BATCH_DATE])
    )
    return profile.select(
        c.BATCH_DATE, "feed", "column_name", "null_count", "row_count"
    )


def find_duplicate_feed_keys(
    raw_members: DataFrame, raw_branches: DataFrame
) -> DataFrame:
    """Find member and branch keys duplicated within a delivery. A `version_count` above 1 indicates a conflict."""

    def build_report(feed: str, raw_df: DataFrame, target: s.Table) -> DataFrame:
        value_columns = [
            name for name in s.FEEDS[feed].columns if name not in target.key
        ]
        duplicates = find_duplicate_keys(
            clean_values(raw_df), [c.BATCH_DATE, *target.key], value_columns
        )
        return duplicates.select(
            c.BATCH_DATE,
            lit(feed).alias("feed"),
            format_natural_key(target),
            "row_count",
            "version_count",
        )

    return build_report(s.MEMBER_FEED, raw_members, s.MEMBERS).union(
        build_report(s.BRANCH_FEED, raw_branches, s.BRANCHES)
    )


def find_orphan_keys(
    warehouse: Warehouse, parents: Parents, transactions: DataFrame
) -> DataFrame:
    """Find band, member and branch keys that cleaned rows reference but that were unknown as of their batch date."""
    checks = {
        "member_band": (parents[s.MEMBERS], s.BANDS),
        "transaction_member": (transactions, s.MEMBERS),
        "transaction_branch": (transactions, s.BRANCHES),
    }
    reports = [
        count_foreign_key_values(child_df, parent.key, by=[c.BATCH_DATE])
        .join(get_known_keys(warehouse, parent, parents), list(parent.key), "left")
        .where(is_orphan(parent, KNOWN_SINCE))
        .select(
            c.BATCH_DATE,
            lit(name).alias("check_name"),
            format_natural_key(parent),
            "row_count",
        )
        for name, (child_df, parent) in checks.items()
    ]
    return reduce(DataFrame.union, reports)


def find_column_violations(feed: s.Table, df: DataFrame) -> DataFrame:
    """Return the cleaned feed rows that violate a column constraint, once per violated rule."""
    rules = build_column_rules(CLEANED_FIELDS[feed])
    if feed == s.RAW_MEMBERS:
        rules.append(
            Rule(
                c.INCOME_BAND_DESCRIPTION,
                "not_null",
                isnull(c.INCOME_BAND_DESCRIPTION) & isnotnull(c.INCOME_BAND),
            )
        )
    return find_violations(df, rules)


def count_column_violations(cleaned_feeds: Feeds) -> DataFrame:
    """Count the rows that violate each column constraint, per delivery and feed."""
    rule_columns = ("column_name", "rule_name")
    violations = cleaned_feeds.report(
        lambda feed, df: find_column_violations(feed, df).select(
            c.BATCH_DATE, *rule_columns
        )
    )
    return violations.groupBy(c.BATCH_DATE, "feed", *rule_columns).agg(
        count("*").alias("row_count")
    )


def profile_unparsed_formats(raw_feeds: Feeds) -> DataFrame:
    """Profile the formats of non-missing values that parsed to null, masking digits as 9 and letters as A."""

    def find_unparsed_values(feed: s.Table, df: DataFrame) -> DataFrame:
        column_names = [name for name in feed.columns if name in PARSERS]
        unparsed = [
            when(isnull(cleaned(name)), null_if_missing(name)).alias(name)
            for name in column_names
        ]
        return (
            df.select(unparsed)
            .unpivot([], column_names, "column_name", "value")
            .dropna()
        )

    format_mask = translate(
        "value", digits + ascii_letters, "9" * len(digits) + "A" * len(ascii_letters)
    )
    return (
        raw_feeds.report(find_unparsed_values)
        .groupBy("feed", "column_name", format_mask.alias("shape"))
        .agg(count("*").alias("row_count"), F.min("value").alias("example"))
    )


def build_value_mapping(raw_df: DataFrame, column: str) -> DataFrame:
    """Return each distinct raw value of a feed column with its cleaned value and row count."""
    value_counts = raw_df.groupBy(column).agg(count("*").alias("row_count"))
    return value_counts.select(
        col(column).alias("raw_value"),
        cleaned(column).alias("cleaned_value"),
        "row_count",
    )


def compute_delivery_delays(transactions: DataFrame) -> DataFrame:
    """Compute the arrival delay of cleaned transactions in days, per delivery and transaction month.

    `reopens_month` flags a month that ended before the previous delivery and therefore appeared complete.
    """
    delay_days = datediff(c.BATCH_DATE, to_date(c.TRANSACTION_TIME))
    monthly_delays = transactions.groupBy(
        c.BATCH_DATE, trunc_to_month(c.TRANSACTION_TIME).alias(c.MONTH)
    ).agg(
        *count_and_volume(),
        F.min(delay_days).alias("min_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
    )
    # There is at most one delivery a day, so their dates fit in one array.
    delivery_dates = (
        transactions.select(c.BATCH_DATE)
        .distinct()
        .agg(sort_array(collect_list(c.BATCH_DATE)).alias("days"))
    )
    previous_deliveries = delivery_dates.select(
        "days", posexplode("days").alias("position", c.BATCH_DATE)
    ).selectExpr(c.BATCH_DATE, "get(days, position - 1) AS previous_delivery")
    reopens_month = coalesce(last_day(c.MONTH) < col("previous_delivery"), lit(False))
    non_null_delays = monthly_delays.where(isnotnull("min_delay_days"))
    return non_null_delays.join(previous_deliveries, c.BATCH_DATE).select(
        *monthly_delays.columns, reopens_month.alias("reopens_month")
    )


def format_natural_key(table: s.Table) -> Column:
    """Format the table's natural key as a single string, such as '0101/7' for a branch."""
    return concat_ws("/", *table.key).alias("key_value")
