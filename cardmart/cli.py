"""Command-line interface with one subcommand per job. Exits with 0 on success, 1 on failure and 2 on a usage error."""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from cardmart import schema as s
from cardmart.catalog import get_all_queries
from cardmart.functions.calendar import MONTH_NAMES
from cardmart.periods import REPORT_YEAR, Period
from cardmart.plans import (
    build,
    flat,
    history,
    replay,
    reports,
    staging,
    star,
    withdrawal,
)
from cardmart.quality.integrity import build_constraint_report
from cardmart.session import build_session
from cardmart.sources.csv_feeds import ENCODING
from cardmart.sources.database import Database, export_table
from cardmart.sources.warehouse import Warehouse
from cardmart.streaming import bursts, loads, summaries
from cardmart.streaming.arrivals import FileStreamSource, PeriodMismatchError

logger = logging.getLogger("cardmart")

Options = argparse.Namespace

TABLES = {
    table.name: table
    for table in (
        *s.WAREHOUSE_TABLES,
        *s.LOAD_TRACKING_TABLES,
        bursts.CARD_SLOTS,
        bursts.CARD_BURSTS,
    )
}
REPORTS = {table.name: report for table, report in reports.REPORTS.items()}
# Maps each streaming job name to its function and the options it accepts.
STREAMS = {
    "transactions": (loads.stage_transactions, ()),
    "members": (loads.upsert_members, ()),
    "facts": (loads.load_facts, ("period", "locale")),
    "activity": (summaries.track_member_activity, ("as_of",)),
    "volume": (summaries.track_monthly_volume, ("period",)),
    "accounts": (summaries.track_card_accounts, ()),
    "bursts": (bursts.detect_bursts, ()),
}
# Maps each optional table to the function that builds its SQL view.
OPTIONAL_VIEWS = {
    history.MEMBER_VERSIONS: history.dated_versions,
    history.VERSIONED_TRANSACTIONS: history.described_history,
    summaries.MEMBER_INDICATORS: partial(
        summaries.current_rows, table=summaries.MEMBER_INDICATORS
    ),
    summaries.CARD_ACCOUNTS: partial(
        summaries.current_rows, table=summaries.CARD_ACCOUNTS
    ),
    reports.MONTHLY_VOLUME: partial(Warehouse.published, table=reports.MONTHLY_VOLUME),
    bursts.CARD_BURSTS: bursts.current_bursts,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        spark = build_session(
            options.master, dict(setting.split("=", 1) for setting in options.conf)
        )
        options.run(Warehouse(spark, options.warehouse), options)
    except (
        FileNotFoundError,
        staging.ConstraintViolation,
        staging.DeliveryConflict,
        PeriodMismatchError,
    ) as error:
        logger.error("%s failed: %s", options.command, error)
        return 1
    except Exception:
        logger.exception("%s failed", options.command)
        return 1
    logger.info("%s finished in %.1f s", options.command, time.monotonic() - start_time)
    return 0


def run_load(warehouse: Warehouse, options: Options) -> None:
    """Load one delivery of CSV files into staging."""
    build.load_files(
        warehouse, _get_feed_paths(options), options.delivery, options.quarantine
    )


def run_flat(warehouse: Warehouse, options: Options) -> None:
    """Build or refresh the flat table of member activity."""
    update_columns = s.FLAT.columns if options.renew_all else flat.REFRESHED_COLUMNS
    flat.refresh_flat_table(
        warehouse, options.as_of, options.run_time, options.months, update_columns
    )


def run_star(warehouse: Warehouse, options: Options) -> None:
    """Build or refresh the star schema."""
    star.load_star(
        warehouse, _get_calendar_period(options), options.run_time, options.locale
    )


def run_build(warehouse: Warehouse, options: Options) -> None:
    """Run load, flat, star and both reports, and show the control totals."""
    control_totals = build.build_warehouse(
        warehouse,
        _get_feed_paths(options),
        delivery=options.delivery,
        as_of=options.as_of,
        calendar=_get_calendar_period(options),
        run_time=options.run_time,
        quarantine=options.quarantine,
        locale=options.locale,
    )
    _write_or_show(control_totals, options)


def run_report(warehouse: Warehouse, options: Options) -> None:
    """Compute a predefined report from the stored star schema."""
    _write_or_show(REPORTS[options.name](warehouse), options)


def run_replay(warehouse: Warehouse, _: Options) -> None:
    """Stage quarantined transactions whose member and branch have since been loaded."""
    replay.replay_quarantine(warehouse)


def run_withdraw(warehouse: Warehouse, options: Options) -> None:
    """Roll back a delivery from staging and the star schema, restoring the rows it overwrote."""
    withdrawal.roll_back_delivery(warehouse, options.delivery, options.run_time)


def run_history(warehouse: Warehouse, _: Options) -> None:
    """Maintain member history (SCD Type 2) and link each transaction to the version in effect at the time."""
    history.load_member_history(warehouse)


def run_check(warehouse: Warehouse, _: Options) -> None:
    """Validate the keys and constraints of all tables, and fail on any violation."""
    violations = build_constraint_report(warehouse).where("row_count > 0").collect()
    if violations:
        raise staging.ConstraintViolation(
            "; ".join("{} ({}) {}: {} rows".format(*row) for row in violations)
        )


def run_compact(warehouse: Warehouse, options: Options) -> None:
    """Compact each table into a single load and print the folders that are no longer needed."""
    for name in options.tables:
        warehouse.compact(TABLES[name])
        print(*warehouse.unused_folders(TABLES[name]), sep="\n")


def run_export(warehouse: Warehouse, options: Options) -> None:
    """Sync tables to the database configured by the DB_ environment variables."""
    database = Database.from_environment()
    if database is None:
        raise ValueError("set DB_URL, or DB_HOST and DB_NAME")
    database = replace(
        database, connections=options.connections or database.connections
    )
    for name in options.tables:
        export_table(warehouse.read(TABLES[name]), TABLES[name], database)


def run_stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job that updates a table from incoming Parquet files."""
    source = FileStreamSource(
        options.arrivals, options.files_per_batch, options.interval
    )
    job, option_names = STREAMS[options.job]
    job_options = {
        "period": _get_calendar_period(options),
        "locale": options.locale,
        "as_of": options.as_of,
    }
    job(
        warehouse, source, **{name: job_options[name] for name in option_names}
    ).awaitTermination()


def run_sql(warehouse: Warehouse, options: Options) -> None:
    """Run a Spark SQL query over the warehouse tables."""
    warehouse.register_views()
    for table, build_view in OPTIONAL_VIEWS.items():
        if not warehouse.is_new(table):
            build_view(warehouse).createOrReplaceTempView(table.name)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def run_query(warehouse: Warehouse, options: Options) -> None:
    """Run a predefined query. These queries never modify the warehouse."""
    raw_params = dict(param.split("=", 1) for param in options.parameters)
    params = {
        name: int(text) if text.isdigit() else date.fromisoformat(text)
        for name, text in raw_params.items()
    }
    _write_or_show(
        get_all_queries()[options.name](warehouse.spark, warehouse.root, **params),
        options,
    )


def _get_feed_paths(options: Options) -> staging.FeedPaths:
    return staging.FeedPaths(
        options.members, options.branches, options.transactions, options.encoding
    )


def _get_calendar_period(options: Options) -> Period:
    first_day, last_day = options.calendar
    return Period(first_day, last_day + timedelta(days=1))


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parse_date = date.fromisoformat
    year = Period.year(REPORT_YEAR)
    common, feeds, as_of, run_time, calendar, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )

    common.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    for feed in ("members", "branches", "transactions"):
        feeds.add_argument(
            f"--{feed}", required=True, metavar="PATH", help="CSV file, folder or glob"
        )
    feeds.add_argument(
        "--delivery",
        type=parse_date,
        help="date that names the delivery; without it, its contents do",
    )
    feeds.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad rows aside instead of failing",
    )
    feeds.add_argument("--encoding", default=ENCODING)
    as_of.add_argument(
        "--as-of",
        type=parse_date,
        default=date.today(),
        help="count activity up to this day's month",
    )
    run_time.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="stamp for written rows",
    )
    calendar.add_argument(
        "--calendar",
        type=parse_date,
        nargs=2,
        default=(year.start, year.last_day),
        metavar=("FIRST_DAY", "LAST_DAY"),
    )
    calendar.add_argument(
        "--locale",
        choices=MONTH_NAMES,
        default="en",
        help="language of month and weekday names",
    )
    output.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    output.add_argument(
        "--rows", type=int, default=100, help="rows to show when there is no --output"
    )

    parser = argparse.ArgumentParser(prog="cardmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable[[Warehouse, Options], None], *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common, *parents], help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    add_command("build", run_build, feeds, as_of, run_time, calendar, output)
    add_command("load", run_load, feeds)
    flat_parser = add_command("flat", run_flat, as_of, run_time)
    flat_parser.add_argument("--months", type=int, default=3)
    flat_parser.add_argument(
        "--renew-all",
        action="store_true",
        help="also overwrite name, band and principal branch",
    )
    add_command("star", run_star, run_time, calendar)
    add_command("report", run_report, output).add_argument("name", choices=REPORTS)
    add_command("replay", run_replay)
    add_command("withdraw", run_withdraw, run_time).add_argument(
        "delivery", type=parse_date, help="date of the delivery"
    )
    add_command("history", run_history)
    add_command("check", run_check)
    add_command("compact", run_compact).add_argument(
        "tables", nargs="+", choices=TABLES, metavar="TABLE"
    )
    keyed_tables = [name for name, table in TABLES.items() if table.primary_key]
    export_parser = add_command("export", run_export)
    export_parser.add_argument(
        "tables", nargs="+", choices=keyed_tables, metavar="TABLE"
    )
    export_parser.add_argument(
        "--connections",
        type=int,
        help="how many to open at once (default: DB_CONNECTIONS, or 8)",
    )
    stream_parser = add_command("stream", run_stream, as_of, calendar)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--arrivals",
        required=True,
        metavar="PATH",
        help="folder in which the files arrive",
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job stops when it has caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    add_command("sql", run_sql, output).add_argument("statement")
    query_parser = add_command("query", run_query, output)
    query_parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="NAME",
        help=", ".join(get_all_queries()),
    )
    query_parser.add_argument(
        "parameters",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as year=2024 or as_of=2025-07-01",
    )
    return parser
