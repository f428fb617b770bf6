"""Detect headers and record boundaries in CSV files that are read in splits.

A quoted field may contain line breaks, so record boundaries depend on all preceding lines. Each line is
therefore evaluated twice, as if it started outside and inside quotes, and running totals over the file determine
which case applies. Most files have no line that can end inside quotes, and skip this step and its shuffles.
"""

from __future__ import annotations

import codecs
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from cardmart.columns import FILE_NAME, LINE_ID
from cardmart.operators.joins import lookup
from cardmart.operators.slices import (
    last_non_null_preceding,
    apply_sliced_windows,
    apply_sliced_window_steps,
    sum_preceding,
)
from cardmart.sources.scratch import materialize

# A file's delimiter is the most frequent candidate in its header; ties go to the one listed first.
DELIMITERS = (";", ",", "\t", "|")
# A record whose quote stays open for more lines than this is treated as malformed and quarantined in chunks.
MAX_RECORD_LINES = 10_000

_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'


class CsvFiles:
    """The lines of a set of CSV files, materialized once in scratch storage, with metadata for each input split."""

    def __init__(self, text: DataFrame, encoding: str) -> None:
        self._lines = materialize(
            text.select(
                expr(
                    f"url_decode(replace(_metadata.file_path, '+', '%2B')) AS {FILE_NAME}"
                ),
                expr("_metadata.file_size AS _bytes"),
                expr("_metadata.file_block_start AS _split"),
                monotonically_increasing_id().alias("_position"),
                decode(col("value").cast("binary"), encoding).alias("line"),
            )
        )
        self._splits = materialize(
            _summarize_splits(self._lines, codecs.BOM_UTF8.decode(encoding))
        )
        layouts = self._splits.select("_header", "_multiline").distinct().collect()
        self.headers: list[str] = sorted(
            {header for header, _ in layouts if header is not None}
        )
        self._multiline = any(multiline for _, multiline in layouts)
        if any("\r" in header for header in self.headers):
            raise ValueError(
                "lines must end in a line feed, not in a carriage return alone"
            )

    def records(self) -> DataFrame:
        """Return the raw text (`line`) of every data record, with its source file, `_header` and `id_linha`.

        IDs increase by file name, then by line. `_whole` is false for all but the first chunk of an oversized record.
        """
        lines_df = self._numbered().where(f"{LINE_ID} > _header_no")
        records_df = lines_df.where("NOT _multiline").select(
            FILE_NAME, LINE_ID, "_header", "line", lit(True).alias("_whole")
        )
        if self._multiline:
            records_df = records_df.unionByName(
                materialize(
                    _merge_multiline_records(lines_df.where("_multiline"), self.headers)
                )
            )
        return records_df.withColumn("line", _strip_carriage_return("line")).where(
            "line != ''"
        )

    def files(self) -> DataFrame:
        """Return each non-empty file with its `_header`."""
        return self._splits.select(FILE_NAME, "_header").distinct()

    def digest(self) -> str:
        """Compute a checksum of the file contents, independent of file names and split boundaries."""
        line_hash = f"CAST(xxhash64(line, {LINE_ID} - _first_no) AS decimal(28,0))"
        file_hashes_df = (
            self._numbered()
            .groupBy(FILE_NAME, "_bytes")
            .agg(expr(f"sum({line_hash}) AS lines"))
        )
        return str(
            file_hashes_df.agg(
                expr("sum(CAST(xxhash64(_bytes, lines) AS decimal(28,0)))")
            ).first()[0]
            or 0
        )

    def _numbered(self) -> DataFrame:
        return lookup(self._lines, self._splits, [FILE_NAME, "_split"]).withColumn(
            LINE_ID, expr("_position + _shift")
        )


def detect_delimiter(header: str) -> str:
    return max(DELIMITERS, key=header.count)


def _summarize_splits(lines_df: DataFrame, byte_order_mark: str) -> DataFrame:
    """Return each split's file metadata and the offset that converts its positions to global line numbers."""
    may_end_in_quotes = col("line").contains('"') & col("line").rlike(
        f"(?:^|[{''.join(DELIMITERS)}]){_UNCLOSED_FIELD_PATTERN}\\z"
    )
    splits_df = lines_df.groupBy(FILE_NAME, "_split").agg(
        count("*").alias("size"),
        F.min("_position").alias("first"),
        F.min(when(~col("line").isin("", "\r"), col("_position"))).alias("_position"),
        bool_or(may_end_in_quotes).alias("may_end_open"),
    )
    splits_df = materialize(splits_df.withColumn("feed", lit(0)))
    first_lines_df = lookup(lines_df, splits_df, ["_position"], "left_semi").select(
        "_position", "line"
    )
    offsets_df = apply_sliced_windows(
        splits_df, ["feed"], [FILE_NAME, "_split"], before=sum_preceding("size")
    )
    offsets_df = offsets_df.withColumn("_shift", expr("before + 1 - first")).join(
        first_lines_df, "_position", "left"
    )

    file_window = Window.partitionBy(FILE_NAME)
    line_number = expr("_position + _shift")
    header_candidate = regexp_replace(
        _strip_carriage_return("line"), f"^{byte_order_mark}", ""
    )
    return offsets_df.select(
        FILE_NAME,
        "_split",
        "_shift",
        F.min("before").over(file_window).alias("_first_no"),
        F.min(line_number).over(file_window).alias("_header_no"),
        min_by(header_candidate, line_number).over(file_window).alias("_header"),
        bool_or("may_end_open").over(file_window).alias("_multiline"),
    )


def _merge_multiline_records(lines_df: DataFrame, headers: list[str]) -> DataFrame:
    """Concatenate the lines that belong to the same record.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. Whether a line starts inside
    quotes therefore follows from the last reset and the number of toggles since then.
    """
    line_variants = {
        "from_outside": col("line"),
        "from_inside": concat(lit('"'), "line"),
    }
    end_states = {
        name: _ends_inside_quotes(text, headers) for name, text in line_variants.items()
    }
    quote_states_df = materialize(
        lines_df.select(FILE_NAME, LINE_ID, "_header", "line").withColumns(end_states)
    )
    toggle = expr("int(from_outside AND NOT from_inside)")
    reset_offset = expr(
        "IF(from_outside = from_inside, int(from_outside) - flips, NULL)"
    )
    record_start = expr(f"IF((flips + coalesce(settled, 0)) % 2 = 0, {LINE_ID}, NULL)")
    steps = [
        {"flips": sum_preceding(toggle)},
        {"settled": last_non_null_preceding(reset_offset)},
        {"start": last_non_null_preceding(record_start)},
    ]
    boundaries_df = apply_sliced_window_steps(
        quote_states_df, [FILE_NAME], [LINE_ID], steps
    )

    record_text = array_join(
        sort_array(collect_list(struct(LINE_ID, "line")))["line"], "\n"
    )
    return (
        boundaries_df.withColumn("start", coalesce(record_start, "start"))
        .groupBy(
            FILE_NAME,
            "_header",
            "start",
            expr(f"({LINE_ID} - start) DIV {MAX_RECORD_LINES} AS piece"),
        )
        .agg(record_text.alias("line"))
        .selectExpr(
            FILE_NAME, f"start AS {LINE_ID}", "_header", "line", "piece = 0 AS _whole"
        )
    )


def _ends_inside_quotes(text: Column, headers: list[str]) -> Column:
    """Check whether `text` ends inside a quoted field. A field is quoted only if its first character is a quote."""
    case_expr = when(~text.contains('"'), False)
    for header in headers:
        delimiter = re.escape(detect_delimiter(header))
        field_pattern = (
            f'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^{delimiter}]*+{delimiter}'
        )
        case_expr = case_expr.when(
            col("_header") == header,
            text.rlike(f"^(?:{field_pattern})*+{_UNCLOSED_FIELD_PATTERN}\\z"),
        )
    return case_expr


def _strip_carriage_return(column: str) -> Column:
    return expr(
        f"IF(endswith({column}, '\\r'), left({column}, length({column}) - 1), {column})"
    )
