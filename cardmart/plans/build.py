"""End-to-end warehouse build: CSV files to staging, flat table, star schema and reports."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cardmart import columns as c
from cardmart import schema as s
from cardmart.functions.measures import total
from cardmart.periods import Period
from cardmart.plans.flat import refresh_flat_table
from cardmart.plans.reports import REPORTS
from cardmart.plans.staging import FeedPaths, load_csv_delivery
from cardmart.plans.star import load_star
from cardmart.plans.submissions import load_submission
from cardmart.session import run_concurrently
from cardmart.sources.warehouse import Warehouse

# The amount column of each output, whose total must reconcile from one output to the next.
CONTROL_AMOUNT_COLUMNS = {
    s.TRANSACTIONS: c.AMOUNT,
    s.FLAT: "vlr_total_3m",
    s.FACTS: c.AMOUNT,
    **dict.fromkeys(REPORTS, c.VOLUME),
}


def build_warehouse(
    warehouse: Warehouse,
    paths: FeedPaths,
    *,
    delivery: date | None,
    as_of: date,
    calendar: Period,
    run_time: datetime,
    quarantine: bool = False,
    locale: str = "en",
) -> DataFrame:
    """Load one CSV delivery, refresh all downstream tables, and return the control totals."""

    def refresh_star_and_reports() -> None:
        load_star(warehouse, calendar, run_time, locale)
        write_reports(warehouse)

    load_files(warehouse, paths, delivery, quarantine)
    run_concurrently(
        warehouse.spark,
        partial(refresh_flat_table, warehouse, as_of, run_time),
        refresh_star_and_reports,
    )
    return compute_control_totals(warehouse)


def load_files(
    warehouse: Warehouse, paths: FeedPaths, delivery: date | None, quarantine: bool
) -> None:
    """Load the files as a dated delivery or, if no date is given, as a submission identified by its contents."""
    if delivery:
        load_csv_delivery(warehouse, paths, delivery, quarantine)
    else:
        load_submission(warehouse, paths, quarantine=quarantine)


def write_reports(warehouse: Warehouse) -> None:
    writes = [
        partial(warehouse.replace, table, build_report(warehouse))
        for table, build_report in REPORTS.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, the amount total of every warehouse table and report."""
    totals = [
        warehouse.read(table).agg(
            lit(table.name).alias("output_name"),
            count("*").alias("row_count"),
            total(CONTROL_AMOUNT_COLUMNS.get(table, lit(None))).alias("amount_total"),
        )
        for table in (*s.WAREHOUSE_TABLES, *REPORTS)
    ]
    return reduce(DataFrame.union, totals)
