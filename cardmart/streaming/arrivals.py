"""File stream source and the exactly-once handling shared by all streaming jobs.

Spark may replay a micro-batch after a restart. To keep writes idempotent, each batch is written as a numbered
step that a table commits only once. The checkpoint is stored inside the warehouse because batch IDs are only
meaningful for the tables they were written to.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardmart.periods import Period
from cardmart.schema import Table
from cardmart.sources.files import Files, escape_glob
from cardmart.sources.scratch import scratch_scope
from cardmart.sources.warehouse import Step, Warehouse


class PeriodMismatchError(Exception):
    """Raised when a stream is resumed with a different period than its state was built for."""


def pin_period(warehouse: Warehouse, job: str, period: Period) -> None:
    """Record the period that a job's state covers, or validate it if the job has run before."""
    files = Files(warehouse.spark)
    path = f"{warehouse.root}/_streams/{job}.period"
    requested_period = f"{period.start} to {period.last_day}"
    if not files.exists(path):
        files.create(path, requested_period)
    elif (pinned_period := files.first_line(path)) != requested_period:
        raise PeriodMismatchError(
            f"{job} covers {pinned_period}; use another warehouse folder for {requested_period}"
        )


@dataclass(frozen=True)
class Batch:
    rows: DataFrame
    step: Step


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source for a Parquet directory or single file, with its batch size and trigger settings.

    With an `interval` such as '1 minute', the query keeps running. Otherwise it processes available files and stops.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        if not Files(spark).exists(str(self.path)):
            raise FileNotFoundError(f"nothing to stream at {self.path}")
        reader = spark.readStream.schema(table.ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Spark's file source only accepts a single file when its path is a glob pattern.
        parent, separator, name = escape_glob(str(self.path).rstrip("/")).rpartition(
            "/"
        )
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        job: str,
        batch_handler: Callable[[Batch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume a query that passes each micro-batch of `stream_df` to `batch_handler`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(warehouse.spark):
                batch_handler(Batch(batch_df, Step(job, batch_id)))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{warehouse.root}/_streams/{job}"
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
