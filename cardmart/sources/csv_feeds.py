"""Read a feed from CSV files that differ in delimiter, quoting and column order.

All files are scanned together, in splits, and each record is parsed by Spark's CSV parser according to its
file's header. Every field is read as a string; type casting is left to the cleaning step.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, from_csv, isnull, lit

from cardmart.columns import FILE_NAME, LINE_ID
from cardmart.functions.text import null_if_missing
from cardmart.sources.csv_records import CsvFiles, detect_delimiter
from cardmart.sources.files import Files, escape_glob
from cardmart.sources.scratch import materialize

logger = logging.getLogger(__name__)

ENCODING = "ISO-8859-1"
# Unicode noncharacter appended to every record as an extra field, to detect where the record's own fields end.
END_SENTINEL = chr(0xFDD0)


@dataclass(frozen=True)
class Extract:
    """The result of parsing a feed.

    `rows` has the requested columns, the source file in `nom_arquivo` and an `id_linha` ordered by file name and then
    by line. `set_aside` has the source file and raw `line` of malformed records (extra fields or an unclosed quote).
    """

    rows: DataFrame
    set_aside: DataFrame
    set_aside_count: int


def open_feed(spark: SparkSession, path: str, encoding: str = ENCODING) -> CsvFiles:
    """Read the file, folder or glob at `path` on the executors. Raise FileNotFoundError if no file matches."""
    return CsvFiles(_scan_files(spark, path, "text", lineSep="\n"), encoding)


def parse_feed(files: CsvFiles, columns: Sequence[str]) -> Extract:
    """Parse the files once and materialize the result in scratch storage.

    Empty lines are skipped and unknown columns ignored. Missing columns, missing trailing fields
    and missing-value markers become null. Line breaks inside quoted fields are preserved.
    """
    records_df = files.records()
    parsed_df = reduce(
        DataFrame.union,
        [
            _parse_records(records_df, header, columns)
            for header in files.headers or [""]
        ],
    )
    parsed_df = materialize(
        parsed_df.withColumns({name: null_if_missing(name) for name in columns})
    )
    valid_df = parsed_df.where("line IS NULL").drop("line")
    malformed_df = parsed_df.where("line IS NOT NULL").select(FILE_NAME, "line")
    if logger.isEnabledFor(logging.INFO):
        _log_files(files.files(), parsed_df)
    return Extract(valid_df, malformed_df, malformed_df.count())


def get_last_modified(spark: SparkSession, path: str) -> datetime:
    """Return the latest modification time of the files at `path`, as a naive datetime in the session time zone."""
    last_modified = F.max("modificationTime").cast("timestamp_ntz")
    return (
        _scan_files(spark, path, "binaryFile").agg(last_modified).first()[0]
        or datetime.min
    )


def _scan_files(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    if matches := [escape_glob(match) for match in Files(spark).glob(str(path))]:
        files_df = spark.read.load(
            matches, file_format, recursiveFileLookup=True, **options
        )
        # Only the count is needed, so avoid transferring the file names from the JVM to Python.
        if len(files_df._jdf.inputFiles()):
            return files_df
    raise FileNotFoundError(f"no feed file at {path}")


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header], delimiter=detect_delimiter(header)))


def _parse_records(
    records_df: DataFrame, header: str, columns: Sequence[str]
) -> DataFrame:
    """Parse the records that share `header` into columns. `line` is non-null only for malformed records."""
    delimiter = detect_delimiter(header)
    header_columns = _parse_header(header)
    field_names = [f"_field{position}" for position in range(len(header_columns) + 1)]
    line_with_sentinel = concat("line", lit(delimiter + END_SENTINEL))
    fields = from_csv(
        line_with_sentinel,
        ", ".join(f"{name} string" for name in field_names),
        {"sep": delimiter, "escape": '"'},
    )
    column_exprs = [
        (
            f"nullif(_fields.{field_names[header_columns.index(name)]}, '{END_SENTINEL}') AS {name}"
            if name in header_columns
            else f"CAST(NULL AS string) AS {name}"
        )
        for name in columns
    ]
    line_expr = f"IF(_whole AND array_contains(array(_fields.*), '{END_SENTINEL}'), NULL, line) AS line"
    return (
        records_df.where(col("_header") == header)
        .withColumn("_fields", fields)
        .selectExpr(FILE_NAME, LINE_ID, line_expr, *column_exprs)
    )


def _log_files(files: DataFrame, parsed_df: DataFrame) -> None:
    counts_df = parsed_df.groupBy(FILE_NAME).agg(
        count_if(isnull("line")).alias("rows"), count("line").alias("malformed")
    )
    for file_name, header, *row_counts in (
        files.join(counts_df, FILE_NAME, "left")
        .fillna(0)
        .orderBy(FILE_NAME)
        .toLocalIterator()
    ):
        logger.info(
            "%s: %d columns, %d rows, %d lines set aside",
            file_name,
            len(_parse_header(header or "")),
            *row_counts,
        )
