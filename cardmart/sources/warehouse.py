"""Parquet-backed warehouse tables stored under a single root directory.

Every write goes to a new numbered load directory and is committed once Spark writes its `_SUCCESS` marker:

    <root>/stg_associados/load=000001-full/
    <root>/stg_transacoes/load=000001-add/dat_lote=2026-01-02/dat_mes=2025-12-01/

A table consists of its latest `full` load plus all subsequent `add` loads. A compacted load such as `from7`
supersedes the loads from number 7 up to itself. Files are never overwritten or deleted, so a job that fails
midway leaves the previous contents readable. Concurrent writers to the same table are not supported.

Until its first `full` load, a table also includes its base data: the rows of a standalone
`<root>/<table>.parquet`, or those of the warehouse it was forked from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cardmart.columns import BATCH_DATE, PAYMENT_MODE, PAYMENT_MODES
from cardmart.functions.calendar import trunc_to_month
from cardmart.operators.dedup import last_per_key
from cardmart.operators.keys import highest
from cardmart.periods import Period, any_of, shift_month
from cardmart.schema import DIM_MODE, LOAD_TRACKING_TABLES, WAREHOUSE_TABLES, Table
from cardmart.session import run_concurrently
from cardmart.sources.files import Files, escape_glob
from cardmart.sources.scratch import TABLE_COMPRESSION, new_scratch_path

MONTH_PARTITION = "dat_mes"
FULL, ADD, FROM = "full", "add", "from"
# Adaptive query execution coalesces a partition's write tasks when they are small and splits them when skewed.
WRITERS_PER_PARTITION = 8
LOADS_PER_MERGE = 8


class Step(NamedTuple):
    """Idempotency key for a job's write. A table accepts each step number once, and only in increasing order."""

    job: str
    number: int


class _Load(NamedTuple):
    number: int
    kind: str
    step: Step | None = None

    @classmethod
    def of(cls, path: str) -> _Load:
        number, kind, *step = path.split("/")[0].removeprefix("load=").split("-")
        return cls(int(number), kind, Step(step[0], int(step[1])) if step else None)

    @property
    def first(self) -> int:
        """The number of the earliest load that this load covers."""
        return (
            0
            if self.kind == FULL
            else self.number if self.kind == ADD else int(self.kind.removeprefix(FROM))
        )

    @property
    def folder(self) -> str:
        return "-".join(
            map(str, (f"load={self.number:06d}", self.kind, *(self.step or ())))
        )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table schema. Lineage columns missing from `df` are set to null."""
    missing_columns = {field.name for field in table.lineage} - set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({'NULL' if f.name in missing_columns else f.name} AS {f.type}) AS {f.name}"
            for f in table.stored_fields
        ]
    )


def repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance rows to avoid small files while spreading large table partitions across multiple tasks."""
    if table.by_month_of:
        df = df.withColumn(MONTH_PARTITION, trunc_to_month(table.by_month_of))
    salted_df = df.withColumn(
        "_writer", expr(f"spark_partition_id() % {WRITERS_PER_PARTITION}")
    )
    return salted_df.hint("rebalance", *_get_partition_columns(table), "_writer")


def _get_partition_columns(table: Table) -> list[str]:
    return [
        name
        for name, enabled in (
            (BATCH_DATE, table.by_delivery),
            (MONTH_PARTITION, table.by_month_of),
        )
        if enabled
    ]


def _should_compact(load_spans: Sequence[int]) -> bool:
    """Return whether the loads' combined span is at least `LOADS_PER_MERGE` times that of the oldest load."""
    return sum(load_spans) >= LOADS_PER_MERGE * load_spans[0]


def _get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    return last_per_key(df, table.key, table.newest_by) if table.newest_by else df


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<struct<{table.ddl}>>)) LIMIT 0"
    )


class Warehouse:
    """Reads and writes the tables under `root`. All table state lives in the files; none is cached here."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = Files(spark)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def declare(self, *tables: Table) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        schema_paths = self._files.find(self.root, "*/_schema")
        missing_tables = [
            table for table in tables if f"{table.name}/_schema" not in schema_paths
        ]
        self._create_files(
            {f"{self._folder(table)}/_schema": table.ddl for table in missing_tables}
        )

    def create_tables(self) -> None:
        """Declare the twelve warehouse tables and seed the payment mode dimension with its static values."""
        self.declare(*WAREHOUSE_TABLES)
        if self.is_new(DIM_MODE):
            seed_values = ", ".join(
                f"({key}, '{mode}')" for key, mode in enumerate(PAYMENT_MODES, 1)
            )
            self.append(
                DIM_MODE,
                self.spark.sql(
                    f"VALUES {seed_values} AS modes({DIM_MODE.surrogate}, {PAYMENT_MODE})"
                ),
            )

    def fork(self, tables: Iterable[Table], root: str | None = None) -> Warehouse:
        """Create a shallow clone that reads `tables` from this warehouse in place and stores its own writes.

        The clone is created in scratch space unless `root` is given. The source must not change while it is in use.
        """
        clone = Warehouse(self.spark, root) if root else Warehouse.temporary(self.spark)
        self._create_files(
            {f"{clone._folder(table)}/_origin": self.root for table in tables}
        )
        return clone

    def read(self, table: Table, period: Period | None = None) -> DataFrame:
        """Read the table's current snapshot. If `period` is given, filter to it and prune other month partitions."""
        if period is None:
            return self._read(table)
        partition_filter = f"{MONTH_PARTITION} BETWEEN DATE '{shift_month(period.start, 0)}' AND DATE '{period.last_day}'"
        return self._read(table, expr(partition_filter)).where(
            period.covers(table.by_month_of)
        )

    def read_since(self, table: Table, day: date) -> DataFrame:
        """Read the rows from the start of the month containing `day` onward."""
        month = shift_month(day, 0)
        return self._read(table, col(MONTH_PARTITION) >= month).where(
            trunc_to_month(table.by_month_of) >= month
        )

    def read_periods(self, table: Table, periods: Sequence[Period]) -> DataFrame:
        """Read the rows in any of `periods`. Predicate pushdown lets scans skip other days within those months."""
        months = sorted(
            {
                shift_month(period.start, offset)
                for period in periods
                for offset in range(period.month_count)
            }
        )
        period_filter = any_of([period.covers(table.by_month_of) for period in periods])
        return self._read(table, col(MONTH_PARTITION).isin(months)).where(period_filter)

    def published(self, table: Table) -> DataFrame:
        """Read the table without its lineage columns."""
        return self.read(table).selectExpr(*table.columns)

    def append(self, table: Table, df: DataFrame, step: Step | None = None) -> None:
        """Append `df` to the table. This is a no-op if `step` has already been committed."""
        self._write(table, df, ADD, step)

    def replace(self, table: Table, df: DataFrame, step: Step | None = None) -> None:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        self._write(table, df, FULL, step)

    def record(self, table: Table, entries: Sequence[Mapping[str, object]]) -> None:
        """Append a few rows to a control table."""
        self.append(
            table,
            self.spark.createDataFrame(pa.Table.from_pylist(list(entries))).coalesce(1),
        )

    def compact(self, table: Table) -> None:
        """Compact a table with many small appends into a single load."""
        self.replace(table, repartition_for_write(self.read(table), table))

    def merge_recent(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Run tiered compaction: merge the latest loads once several cover a similar number of appends.

        When called after each of n appends, this leaves O(log n) loads and rewrites each row O(log n) times.
        `filter_fn` may drop rows that are superseded by other rows in the merged loads.
        """
        loads = [load for load in self._current(table) if load.kind != FULL]
        load_spans = [load.number - load.first + 1 for load in loads]
        merge_count = max(
            (
                n
                for n in range(LOADS_PER_MERGE, len(loads) + 1)
                if _should_compact(load_spans[-n:])
            ),
            default=0,
        )
        if merge_count:
            merged_df = filter_fn(
                _get_latest_records(
                    self._read_loads(table, loads[-merge_count:], None), table
                )
            )
            self._write(
                table,
                repartition_for_write(merged_df, table),
                f"{FROM}{loads[-merge_count].first}",
                None,
            )

    def rewrite(
        self,
        table: Table,
        condition: Column,
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Delete the rows matching `condition`, or only those that `filter_fn` drops if it is given.

        Loads that precede the first affected load are not rewritten.
        """
        filter_fn = filter_fn or (lambda df: df.where(~condition.eqNullSafe(True)))
        loads = self._current(table)
        if not all(
            base_df.where(condition).isEmpty()
            for base_df in self._first_rows(table, loads, None)
        ):
            self.replace(
                table, repartition_for_write(filter_fn(self.read(table)), table)
            )
            return
        while (
            loads
            and self._read_loads(table, loads[:1], None).where(condition).isEmpty()
        ):
            del loads[0]
        if loads:
            kind = f"{FROM}{loads[0].first}" if loads[0].first else FULL
            # The loads are already partitioned, so copying them needs no shuffle.
            self._write(
                table, filter_fn(self._read_loads(table, loads, None)), kind, None
            )

    def is_new(self, table: Table) -> bool:
        """Return whether the table has never been written to. Does not scan data files."""
        return not (
            self._current(table)
            or self._origin(table)
            or self._files.exists(self.plain_path(table))
        )

    def last_number(self, table: Table, column: str | None = None) -> int:
        """Return the high-water mark (at least 0) of a column that increases with every load.

        `column` defaults to the surrogate key. Only the latest load is read, so the cost is independent of table
        size, unless that load is empty or may contain updated versions of older rows.
        """
        column = column or table.surrogate
        loads = self._current(table)
        scan_count = 1
        saved_max = max(
            map(int, self._files.find(f"{self._folder(table)}/_retired/{column}", "*")),
            default=0,
        )
        while loads and not table.newest_by:
            if max_value := highest(
                self._read_loads(table, loads[-scan_count:], None), column
            ):
                return max(max_value, saved_max)
            loads = loads[:-scan_count]
            scan_count = scan_count * 8
        return (
            0
            if self.is_new(table)
            else max(highest(self.read(table), column), saved_max)
        )

    def retire_numbers(self, table: Table, column: str | None = None) -> None:
        """Persist the high-water mark so that deleting rows cannot lower `last_number` and cause key reuse."""
        marker_path = f"{self._folder(table)}/_retired/{column or table.surrogate}/{self.last_number(table, column)}"
        if not self._files.exists(marker_path):
            self._files.create(marker_path, "")

    def last_step(self, table: Table, job: str) -> int:
        """Return the step number of the job's last committed write to the table, or -1 if there is none."""
        for load in reversed(self._started(table)):
            if load.step and load.step.job == job and self._is_complete(table, load):
                return load.step.number
        origin = self._origin(table)
        return origin.last_step(table, job) if origin else -1

    def deliveries(self, table: Table) -> set[date]:
        """Return the batch dates present in a table partitioned by delivery. Does not scan data files."""
        active_loads = set(self._current(table))
        partition_paths = self._files.find(
            self._folder(table), f"load=*/{BATCH_DATE}=????-??-??"
        )
        batch_dates = {
            date.fromisoformat(path.rpartition("=")[2])
            for path in partition_paths
            if _Load.of(path) in active_loads
        }
        origin = self._origin(table)
        return batch_dates | origin.deliveries(table) if origin else batch_dates

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded and uncommitted load directories, which are safe to delete while no job is running.

        Each job's last committed step is excluded because the job needs it to resume.
        """
        step_loads = [
            load
            for load in self._started(table)
            if load.step and self._is_complete(table, load)
        ]
        last_load_by_job = {load.step.job: load for load in step_loads}
        retained_loads = {*self._current(table), *last_load_by_job.values()}
        return [
            f"{self._folder(table)}/{load.folder}"
            for load in self._started(table)
            if load not in retained_loads
        ]

    def register_views(self) -> None:
        """Register each existing table as a temporary view of the same name for use in `spark.sql`."""
        for table in (*WAREHOUSE_TABLES, *LOAD_TRACKING_TABLES):
            if not self.is_new(table) or self._files.exists(self._folder(table)):
                self.published(table).createOrReplaceTempView(table.name)

    def plain_path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _create_files(self, contents: Mapping[str, str]) -> None:
        run_concurrently(
            self.spark,
            *[
                partial(self._files.create, path, line)
                for path, line in contents.items()
            ],
        )

    def _started(self, table: Table) -> list[_Load]:
        return sorted(map(_Load.of, self._files.find(self._folder(table), "load=*")))

    def _is_complete(self, table: Table, load: _Load) -> bool:
        return self._files.exists(f"{self._folder(table)}/{load.folder}/_SUCCESS")

    def _current(self, table: Table) -> list[_Load]:
        """Return the committed loads in the current snapshot. Superseded loads are skipped without being checked."""
        active_loads: list[_Load] = []
        for load in reversed(self._started(table)):
            if (
                not active_loads or load.number < active_loads[0].first
            ) and self._is_complete(table, load):
                active_loads.insert(0, load)
        return active_loads

    def _origin(self, table: Table) -> Warehouse | None:
        pointer_path = f"{self._folder(table)}/_origin"
        return (
            Warehouse(self.spark, self._files.first_line(pointer_path))
            if self._files.exists(pointer_path)
            else None
        )

    def _require_declared(self, table: Table) -> None:
        """Raise if the root is not a warehouse, where missing data indicates a wrong path, not an empty table."""
        if not self._files.find(self.root, "*/{_schema,_origin}"):
            raise FileNotFoundError(
                f"{self.root} is no warehouse and has no {table.name}.parquet"
            )

    def _read(self, table: Table, partition_filter: Column | None = None) -> DataFrame:
        loads = self._current(table)
        dfs = [self._read_loads(table, loads, partition_filter)] if loads else []
        dfs += self._first_rows(table, loads, partition_filter)
        if not dfs:
            self._require_declared(table)
            return create_empty_df(self.spark, table)
        combined_df = reduce(DataFrame.union, dfs)
        return (
            _get_latest_records(combined_df, table)
            if len(dfs) > 1 or len(loads) > 1
            else combined_df
        )

    def _first_rows(
        self, table: Table, loads: list[_Load], partition_filter: Column | None
    ) -> list[DataFrame]:
        """Return the table's base data, or an empty list if there is none or a full load has replaced it."""
        if loads and loads[0].kind == FULL:
            return []
        if origin := self._origin(table):
            return [origin._read(table, partition_filter)]
        if not self._files.exists(self.plain_path(table)):
            return []
        base_df = self.spark.read.schema(table.ddl).parquet(
            escape_glob(self.plain_path(table))
        )
        return [base_df.selectExpr(*table.stored_columns)]

    def _read_loads(
        self, table: Table, loads: list[_Load], partition_filter: Column | None
    ) -> DataFrame:
        table_path = self._folder(table)
        ddl = f"{table.ddl}, {MONTH_PARTITION} date" if table.by_month_of else table.ddl
        paths = [escape_glob(f"{table_path}/{load.folder}") for load in loads]
        df = self.spark.read.schema(ddl).option("basePath", table_path).parquet(*paths)
        return (
            df if partition_filter is None else df.where(partition_filter)
        ).selectExpr(*table.stored_columns)

    def _write(self, table: Table, df: DataFrame, kind: str, step: Step | None) -> None:
        if step and step.number <= self.last_step(table, step.job):
            return
        df = conform_to_schema(df, table)
        if table.by_month_of:
            df = df.withColumn(MONTH_PARTITION, trunc_to_month(table.by_month_of))
        load = _Load(
            max((load.number for load in self._started(table)), default=0) + 1,
            kind,
            step,
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        path = f"{self._folder(table)}/{load.folder}"
        # Fact keys follow the read order of a delivery's files, which depends on file size and therefore on the codec.
        compression = None if table.by_delivery else TABLE_COMPRESSION
        writer.partitionBy(_get_partition_columns(table)).parquet(
            path, compression=compression
        )


def read_tables(
    spark: SparkSession, root: str, *tables: Table, period: Period | None = None
) -> list[DataFrame]:
    """Read several tables from one warehouse. `period` filters only those partitioned by month."""
    warehouse = Warehouse(spark, root)
    return [
        warehouse.read(table, period if table.by_month_of else None) for table in tables
    ]
