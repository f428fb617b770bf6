"""Data quality reports as `(spark, data_dir)` queries over a warehouse or a directory of `<table>.parquet` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit

from cardmart import schema as s
from cardmart.periods import REPORT_YEAR, Period
from cardmart.plans import validation
from cardmart.plans.cleaning import Feeds, clean_feeds, clean_values
from cardmart.plans.validation import ACCEPTED
from cardmart.quality import accents, changes, feeds, integrity
from cardmart.sources.scratch import materialize
from cardmart.sources.warehouse import Warehouse, read_tables


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column after cleaning, per feed and delivery."""
    return feeds.profile_nulls(clean_feeds(Feeds.raw(Warehouse(spark, data_dir))))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome a load would have for the incoming rows: deduplicated, dropped, rejected or loaded."""
    warehouse = Warehouse(spark, data_dir)
    raw_feeds = Feeds.raw(warehouse)
    parents = validation.validate_parents(warehouse, raw_feeds)
    transactions = validation.validate_transactions(
        warehouse, raw_feeds.transactions, parents
    )
    return validation.build_audit_report(
        raw_feeds, Feeds(parents[s.MEMBERS], parents[s.BRANCHES], transactions)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member and branch keys duplicated within a delivery."""
    return feeds.find_duplicate_feed_keys(
        *read_tables(spark, data_dir, s.RAW_MEMBERS, s.RAW_BRANCHES)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bands, members and branches that a delivery references before they exist."""
    warehouse = Warehouse(spark, data_dir)
    raw_feeds = Feeds.raw(warehouse)
    return feeds.find_orphan_keys(
        warehouse,
        validation.validate_parents(warehouse, raw_feeds),
        clean_values(raw_feeds.transactions),
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, maximum length and range violations in the cleaned feeds."""
    return feeds.count_column_violations(
        clean_feeds(Feeds.raw(Warehouse(spark, data_dir)))
    )


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw formats that fail to parse, to detect format changes at the source."""
    return feeds.profile_unparsed_formats(Feeds.raw(Warehouse(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction arrival delays and the closed months that each delivery reopens."""
    return feeds.compute_delivery_delays(
        clean_values(Warehouse(spark, data_dir).read(s.RAW_TRANSACTIONS))
    )


def member_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members that each delivery inserts or updates, with their old and new values."""
    warehouse = Warehouse(spark, data_dir)
    parents = validation.validate_parents(
        warehouse, Feeds.raw(warehouse, s.RAW_MEMBERS)
    )
    return changes.build_member_change_log(
        warehouse.read(s.MEMBERS), parents[s.MEMBERS].where(ACCEPTED)
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions in staging, in the deliveries or across both."""
    stored_df, raw_df = read_tables(spark, data_dir, s.TRANSACTIONS, s.RAW_TRANSACTIONS)
    return changes.repeated_transactions(
        stored_df, clean_values(raw_df), Feeds(transactions=raw_df).deliveries()
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's drift from the stored transactions by amount, payment mode, hour and weekday."""
    stored_df, raw_df = read_tables(spark, data_dir, s.TRANSACTIONS, s.RAW_TRANSACTIONS)
    return changes.compute_distribution_drift(stored_df, clean_values(raw_df))


def monthly_volume_restatement(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report how the deliveries restate each cooperative's previously reported monthly volumes."""
    warehouse = Warehouse(spark, data_dir)
    period = Period.year(year)
    raw_feeds = Feeds.raw(warehouse)
    parents = validation.validate_parents(warehouse, raw_feeds)
    validated = validation.validate_transactions(
        warehouse, raw_feeds.transactions, parents
    )

    def get_keys_after_load(table: s.Table) -> DataFrame:
        existing_keys = warehouse.read(table).select(
            *table.key, lit(True).alias("was_stored")
        )
        all_keys = existing_keys.union(
            parents[table].where(ACCEPTED).select(*table.key, lit(False))
        )
        return all_keys.groupBy(*table.key).agg(
            bool_or("was_stored").alias("was_stored")
        )

    return changes.find_restated_months(
        warehouse.read(s.TRANSACTIONS, period),
        materialize(validated.drop("raw")).where(ACCEPTED),
        get_keys_after_load(s.MEMBERS),
        get_keys_after_load(s.BRANCHES),
        period,
    )


def fact_reconciliation(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report the count and volume of staged rows that the star schema for `year` excludes, by reason."""
    tables = read_tables(spark, data_dir, s.TRANSACTIONS, s.MEMBERS, s.BRANCHES)
    return integrity.summarize_fact_outcomes(*tables, Period.year(year))


def staging_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every unique key, foreign key and column constraint on the staging tables."""
    return integrity.build_constraint_report(
        Warehouse(spark, data_dir), s.STAGING_TABLES
    )


def date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of staged transactions, including gap days with no transactions."""
    return integrity.compute_daily_coverage(
        Warehouse(spark, data_dir).read(s.TRANSACTIONS)
    )


def lost_accent_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spellings for member names whose accents were lost."""
    return accents.repair_names(Warehouse(spark, data_dir).read(s.MEMBERS))
