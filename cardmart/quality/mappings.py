"""One `(spark, data_dir)` query per cleaning rule, mapping each raw value to its cleaned value.

Cleaning emits no warnings, so use these queries to review it before a new source goes live. For example, no other
report shows that '12.50' is parsed as 1,250.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart import columns as c
from cardmart.quality.feeds import build_value_mapping
from cardmart.schema import RAW_MEMBERS, RAW_TRANSACTIONS
from cardmart.sources.warehouse import Warehouse


def member_id_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw member IDs on transactions to their stripped values."""
    return build_value_mapping(
        Warehouse(spark, data_dir).read(RAW_TRANSACTIONS), c.MEMBER_ID
    )


def city_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw merchant city names to their normalized values."""
    return build_value_mapping(
        Warehouse(spark, data_dir).read(RAW_TRANSACTIONS), c.CITY
    )


def cooperative_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw cooperative codes on transactions to their zero-padded values."""
    return build_value_mapping(
        Warehouse(spark, data_dir).read(RAW_TRANSACTIONS), c.COOPERATIVE
    )


def mode_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw payment modes to their normalized values, if any."""
    return build_value_mapping(
        Warehouse(spark, data_dir).read(RAW_TRANSACTIONS), c.PAYMENT_MODE
    )


def amount_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw amounts to their parsed values."""
    return build_value_mapping(
        Warehouse(spark, data_dir).read(RAW_TRANSACTIONS), c.AMOUNT
    )


def card_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw card numbers to their parsed values."""
    return build_value_mapping(
        Warehouse(spark, data_dir).read(RAW_TRANSACTIONS), c.CARD
    )


def join_date_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw member join dates to their parsed values."""
    return build_value_mapping(
        Warehouse(spark, data_dir).read(RAW_MEMBERS), c.JOIN_DATE
    )


def timestamp_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw transaction timestamps to their parsed values."""
    return build_value_mapping(
        Warehouse(spark, data_dir).read(RAW_TRANSACTIONS), c.TRANSACTION_TIME
    )
