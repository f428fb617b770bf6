"""Analytics queries taking `(spark, data_dir)`, where `data_dir` is a warehouse or a folder of `<table>.parquet`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart import schema as s
from cardmart.analytics import estimates, members, networks, sequences, volumes
from cardmart.analytics.facts import select_fact_rows
from cardmart.periods import REPORT_DAY, REPORT_YEAR, Period, start_of_day, shift_month
from cardmart.plans.flat import member_activity
from cardmart.sources.warehouse import Warehouse, read_tables


def member_activity_backfill(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Backfill twelve monthly snapshots of the flat table's indicators up to `as_of` into a temporary warehouse."""
    snapshot_period = Period.months_before(shift_month(as_of, 1), 12)
    tables = _read_staging_tables(
        spark, data_dir, members.get_lookback_period(snapshot_period)
    )
    temp_warehouse = Warehouse.temporary(spark)
    temp_warehouse.replace(
        members.ACTIVITY_HISTORY,
        members.build_activity_snapshots(*tables, snapshot_period),
    )
    return temp_warehouse.published(members.ACTIVITY_HISTORY)


def activity_transitions(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count member transitions between frequent, occasional and inactive over the twelve snapshots up to `as_of`."""
    snapshot_period = Period.months_before(shift_month(as_of, 1), 11)
    tables = read_tables(
        spark,
        data_dir,
        s.TRANSACTIONS,
        s.MEMBERS,
        period=members.get_lookback_period(snapshot_period, 4),
    )
    return members.count_status_transitions(*tables, snapshot_period)


def cooperative_engagement(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Summarize frequent members, credit and debit usage and volume per principal cooperative and income band."""
    tables = _read_staging_tables(spark, data_dir, Period.months_before(as_of))
    income_bands = Warehouse(spark, data_dir).read(s.BANDS)
    return members.cooperative_engagement(
        member_activity(*tables, income_bands, as_of, start_of_day(as_of))
    )


def principal_branch_moves(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find members whose principal branch changed between the last two three-month periods."""
    return members.find_principal_branch_changes(
        *_read_staging_tables(spark, data_dir, Period.months_before(as_of, 6)), as_of
    )


def dormant_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who were inactive in the last three complete months of the data."""
    return members.find_dormant_members(
        *read_tables(spark, data_dir, s.TRANSACTIONS, s.MEMBERS)
    )


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's streaks of consecutive active months."""
    return members.find_activity_streaks(_read_transactions(spark, data_dir))


def join_cohort_activity(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute card activity per join-year cohort for each month of `year`."""
    period = Period.year(year)
    return members.compute_cohort_activity(
        *read_tables(spark, data_dir, s.TRANSACTIONS, s.MEMBERS, period=period), period
    )


def member_value_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute recency, frequency and volume (RFM) scores over the three complete months before `as_of`."""
    period = Period.months_before(as_of)
    return members.compute_rfm_scores(
        *read_tables(spark, data_dir, s.TRANSACTIONS, s.MEMBERS, period=period), period
    )


def volume_rollup(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Roll up totals and distinct member counts along the branch and calendar hierarchies."""
    return volumes.volume_rollup(_read_facts(spark, data_dir, year), year)


def branch_monthly_growth(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each branch's monthly volumes, month-over-month growth and year-to-date total."""
    return volumes.compute_branch_monthly_growth(
        _read_facts(spark, data_dir, year), Warehouse(spark, data_dir).read(s.BRANCHES)
    )


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate card usage by weekday, hour and payment mode."""
    return volumes.weekday_hour_profile(_read_facts(spark, data_dir, year))


def city_volume(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute quarterly spending per merchant city."""
    return volumes.city_volume(_read_facts(spark, data_dir, year))


def top_members_per_branch(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each branch's top ten members by volume in `year`."""
    return volumes.get_top_members_per_branch(
        _read_facts(spark, data_dir, year), Warehouse(spark, data_dir).read(s.MEMBERS)
    )


def account_monthly_volume(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute monthly credit and debit totals per account, attributing each card to its latest account."""
    return volumes.compute_account_monthly_volume(
        _read_facts(spark, data_dir, year), _read_transactions(spark, data_dir)
    )


def ticket_percentiles(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the exact median and upper percentile amounts per income band and payment mode."""
    return volumes.compute_ticket_percentiles(_read_facts(spark, data_dir, year))


def rolling_member_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its member's activity over the trailing 90 days."""
    return sequences.compute_rolling_spend(_read_transactions(spark, data_dir))


def card_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account history of each card."""
    return sequences.build_card_account_history(_read_transactions(spark, data_dir))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases above twenty times the member's median amount."""
    return sequences.find_amount_outliers(_read_transactions(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase it most likely reverses, or flag it as unmatched."""
    return sequences.match_refunds(_read_transactions(spark, data_dir))


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members per branch for each month and its trailing three-month window."""
    return estimates.estimate_active_members(_read_transactions(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per cooperative and month."""
    return estimates.estimate_ticket_quantiles(_read_transactions(spark, data_dir))


def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter cards with their estimated transaction counts."""
    return estimates.find_heavy_hitter_cards(_read_transactions(spark, data_dir))


def linked_member_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members connected through shared accounts or cards."""
    return networks.group_linked_members(_read_transactions(spark, data_dir))


def city_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant cities by PageRank over card transitions between cities."""
    return networks.rank_city_hubs(_read_transactions(spark, data_dir))


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(s.TRANSACTIONS)


def _read_staging_tables(
    spark: SparkSession, data_dir: str, period: Period
) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, s.TRANSACTIONS, s.MEMBERS, s.BRANCHES, period=period
    )


def _read_facts(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    period = Period.year(year)
    return select_fact_rows(*_read_staging_tables(spark, data_dir, period), period)
