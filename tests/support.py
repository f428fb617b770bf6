"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cardmart import schema as s
from cardmart.operators import skew
from cardmart.plain_sql import build_sql_query

INPUT_TABLES = (*s.FEEDS.values(), *s.STAGING_TABLES)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
}
# A time zone with a DST gap at 2025-03-09 02:30 and a DST overlap at 2025-11-02 01:30.
DST_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/New_York"}

_ids = count(1)


def make_transaction(
    member_id="m1",
    at="2025-11-10 12:00",
    amount="10",
    *,
    card=1,
    account=1,
    mode="CREDITO",
    city="A",
) -> tuple:
    """Build a staging transaction row with a unique ID."""
    decimal_amount = None if amount is None else Decimal(amount)
    return (
        next(_ids),
        member_id,
        "0001",
        1,
        account,
        card,
        datetime.fromisoformat(str(at)),
        decimal_amount,
        mode,
        city,
    )


def make_arrow_table(table: s.Table, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows in schema column order. Only the raw feeds require lineage columns."""
    fields = table.stored_fields if table in s.FEEDS.values() else table.fields
    return pa.table(
        {
            f.name: pa.array([row[i] for row in rows], ARROW_TYPES[f.type])
            for i, f in enumerate(fields)
        }
    )


def make_dataframe(
    spark: SparkSession, table: s.Table, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), schema=_get_ddl(table))


def write_dataset(
    output_dir: Path, tables: Mapping[s.Table, Sequence[tuple]], files: int = 1
) -> str:
    """Write all input tables as `<table>.parquet`; those missing from `tables` are written empty."""
    for table in INPUT_TABLES:
        rows = list(tables.get(table, ()))
        (output_dir / f"{table.name}.parquet").mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                make_arrow_table(table, rows[part::files]),
                output_dir / f"{table.name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.register("source", pq.read_table(f"{data_dir}/{table.name}.parquet"))
        connection.sql(f"CREATE TABLE {table.name} AS FROM source")
    return connection


def run_reference_sql(data_dir: str, statement_name: str) -> pa.Table:
    """Run one of the library's reference SQL statements in DuckDB and return the result."""
    return (
        connect_duckdb(data_dir).sql(build_sql_query(statement_name)).to_arrow_table()
    )


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def to_row_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return a multiset of rows for order-independent comparison, rounding doubles to ten significant digits."""
    row_tuples = tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
    return Counter(
        tuple(
            f"{value + 0:.10g}" if isinstance(value, float) else value for value in row
        )
        for row in row_tuples
    )


def assert_same_rows(actual, expected) -> None:
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    assert not (
        actual_rows - expected_rows or expected_rows - actual_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(table, expected)


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: disable auto-broadcast and partition coalescing, and lower the hot key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(skew, "HOT_KEY_ROWS", 12)
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate shuffle data loss by unregistering completed map output in the background, once per shuffle."""
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    block_manager_id = context.env().blockManager().blockManagerId()
    stop_event = threading.Event()

    def unregister_map_outputs() -> None:
        pending_ids, next_id = set(), context.newShuffleId() + 1
        while not stop_event.wait(0.002):
            new_ids = {
                shuffle_id
                for shuffle_id in range(next_id, next_id + 4)
                if tracker.containsShuffle(shuffle_id)
            }
            pending_ids, next_id = (
                pending_ids | new_ids,
                max(new_ids, default=next_id - 1) + 1,
            )
            for shuffle_id in [
                shuffle_id
                for shuffle_id in pending_ids
                if tracker.getNumAvailableOutputs(shuffle_id)
            ]:
                tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                pending_ids.remove(shuffle_id)

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def get_retried_stage_ids(spark: SparkSession) -> set[int]:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup())[-200:])
    )
    stages = filter(
        None,
        [tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds],
    )
    return {stage.stageId for stage in stages if stage.currentAttemptId}


def run_selected_queries(
    request: pytest.FixtureRequest, run_query: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run_query` concurrently with the `name` parameter of each selected test using the requesting fixture.

    On small data, Spark query planning dominates the runtime, so running queries concurrently saves minutes.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


def _get_ddl(table: s.Table) -> str:
    return (
        table.ddl
        if table in s.FEEDS.values()
        else ", ".join(f"{f.name} {f.type}" for f in table.fields)
    )
