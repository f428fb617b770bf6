"""Model queries that take `(spark, data_dir)`, where `data_dir` is a warehouse or a folder of `<table>.parquet`.

The default dates hold out part of the data, so each result can also be used to evaluate its predictions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart.models import anomalies, forecast, imputation, inactivity, segments
from cardmart.periods import REPORT_DAY, Period
from cardmart.schema import MEMBERS, TRANSACTIONS
from cardmart.sources.warehouse import Warehouse, read_tables


def member_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Group the members active in the three complete months before `as_of` into five segments."""
    period = Period.months_before(as_of)
    return segments.segment_members(
        Warehouse(spark, data_dir).read(TRANSACTIONS, period), period
    )


def inactivity_prediction(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict each active member's probability of having no transactions in the three months from `as_of`."""
    return inactivity.predict_inactivity(
        *read_tables(spark, data_dir, TRANSACTIONS, MEMBERS), as_of
    )


def payment_mode_imputation(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 12, 1)
) -> DataFrame:
    """Predict credit or debit for transactions with an invalid mode or dated on or after `learn_before`."""
    return imputation.impute_payment_modes(
        Warehouse(spark, data_dir).read(TRANSACTIONS), learn_before
    )


def income_band_imputation(
    spark: SparkSession, data_dir: str, test_joined_from: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict each member's income band from their card spending."""
    return imputation.impute_income_bands(
        *read_tables(spark, data_dir, TRANSACTIONS, MEMBERS), test_joined_from
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 11, 3)
) -> DataFrame:
    """Forecast each cooperative's daily transaction count for the four weeks from `start`."""
    return forecast.forecast_daily_counts(
        Warehouse(spark, data_dir).read(TRANSACTIONS), start
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each transaction's amount, hour, city and velocity deviate from the member's baseline."""
    return anomalies.score_transactions(
        *read_tables(spark, data_dir, TRANSACTIONS, MEMBERS)
    )
