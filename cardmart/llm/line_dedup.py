"""Line-level deduplication that removes later copies of repeated runs of lines. No Python runs on the executors.

Each document is encoded as a sequence of line ids. In their suffix array, all occurrences of a run of k lines form
one interval with a longest common prefix (LCP) of at least k. The earliest occurrence in each interval is kept and
the others are deleted. Deleted spans overlap within a longer repeat, so they merge into maximal runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    flatten,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    split,
    unhex,
    when,
    zip_with,
)

from cardmart.llm.corpus import WHITESPACE, stores_result, prepare_texts
from cardmart.llm.spans import with_merged_spans
from cardmart.llm.suffix_array import RANK_KEY, compute_lcp, sort_suffixes
from cardmart.operators.joins import lookup
from cardmart.operators.slices import apply_sliced_windows, sum_preceding
from cardmart.sources.scratch import materialize

# Matches a line feed before a non-blank line, so blank lines stay attached to the preceding line.
LINE_BREAK = r"\n(?=[^\S\n]*+\S)"
DIGEST_BYTES = 16


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 50, min_docs: int = 3
) -> DataFrame:
    """Remove from each document's `text` the runs of lines that also start earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by line position, and runs are matched against the original input.
    A run must have at least `min_lines` lines, unless it is a single line that has at least `min_chars` characters
    or occurs in at least `min_docs` documents. This removes boilerplate of any length but keeps short lines that
    repeat by chance in fewer documents. Lines are trimmed before comparison, and blank lines are treated as part
    of the preceding line.

    The result also includes `n_lines`, `n_removed`, the deleted `spans` of line numbers, and `longest_repeat`: the
    length of the document's longest run of lines that also occurs elsewhere, whether earlier or later.

    Null text is treated as empty and has no lines. Rows with a null id are dropped, the rest are deduplicated by
    id, and other columns are ignored.
    """
    texts = prepare_texts(docs)
    repeats = _find_repeated_runs(texts, min_lines, min_chars, min_docs)
    longest_repeats = repeats.groupBy("doc_id").agg(
        F.max("repeat").alias("longest_repeat")
    )
    documents = with_merged_spans(texts, repeats.where("end > start")).join(
        longest_repeats, "doc_id", "left"
    )
    return documents.withColumn("lines", _lines()).select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        col("covered").alias("n_removed"),
        coalesce("longest_repeat", lit(0)).cast("long").alias("longest_repeat"),
        "spans",
        array_join(_lines_outside_spans("lines"), "\n").alias("text"),
    )


@stores_result
def _find_repeated_runs(
    texts: DataFrame, min_lines: int, min_chars: int, min_docs: int
) -> DataFrame:
    """For each repeated line, return the longest `repeat` starting there and the span (`start`, `end`) to delete."""
    line_ids, symbol_stats = _assign_line_ids(texts)
    suffixes = sort_suffixes(line_ids)
    lcp_entries = materialize(compute_lcp(suffixes))

    next_entries = lcp_entries.selectExpr(
        "symbol", "rank AS next_rank", "lcp AS next_lcp"
    )
    repeats = (
        lcp_entries.withColumn("next_rank", expr("rank + size"))
        .join(next_entries, ["symbol", "next_rank"], "left")
        .withColumn("repeat", expr("greatest(lcp, next_lcp, IF(size > 1, length, 0))"))
    )
    single_line_condition = f"n_chars >= {min_chars} OR n_docs >= {min_docs}"
    depths = expr(
        f"explode(array_distinct(array({min_lines}, IF({single_line_condition}, 1, {min_lines}))))"
    )
    repeats = lookup(repeats, symbol_stats, ["symbol"], probe=lcp_entries)
    repeats = materialize(
        repeats.select(*RANK_KEY, "first", "lcp", "repeat", depths.alias("depth"))
    )

    occurrences = lookup(
        suffixes, materialize(_with_earliest_suffix(repeats)), RANK_KEY
    )
    delete_length = (
        "IF(length >= depth AND struct(doc_id, position) > earliest, depth, 0)"
    )
    return occurrences.selectExpr(
        "doc_id", "repeat", "position AS start", f"position + {delete_length} AS end"
    )


def _assign_line_ids(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the line id (`symbol`) at each `position` with a repeated line, and each id's `n_chars` and `n_docs`.

    Unique lines cannot be part of a repeat, so they are dropped and leave gaps in the positions. Lines are keyed
    by the first 128 bits of their SHA-256 to avoid shuffling the text.
    """
    lines = texts.select("doc_id", posexplode(_lines()).alias("position", "line"))
    lines = lines.withColumn("line", btrim("line", lit(WHITESPACE)))
    digest = unhex(left(sha2("line", 256), lit(2 * DIGEST_BYTES)))
    lines = materialize(
        lines.select(
            "doc_id",
            "position",
            digest.alias("digest"),
            length("line").alias("n_chars"),
        )
    )
    counts = count("*").alias("count"), count_distinct("doc_id").alias("n_docs")
    repeated_lines = (
        lines.where("n_chars > 0")
        .groupBy("digest", "n_chars")
        .agg(*counts)
        .where("count > 1")
    )
    symbols = materialize(
        repeated_lines.drop("count").withColumn("symbol", monotonically_increasing_id())
    )
    line_ids = lookup(
        lines.drop("n_chars"), symbols.select("digest", "symbol"), ["digest"]
    )
    return line_ids.drop("digest"), symbols.drop("digest")


def _with_earliest_suffix(lcp_entries: DataFrame) -> DataFrame:
    """Add the `earliest` suffix in each entry's LCP interval, whose suffixes share at least `depth` leading lines."""
    is_interval_start = expr("int(lcp < depth)")
    numbered = apply_sliced_windows(
        lcp_entries,
        ["symbol", "depth"],
        ["rank"],
        opened=sum_preceding(is_interval_start),
    )
    numbered = materialize(
        numbered.withColumn("lcp_interval", col("opened") + is_interval_start)
    )
    interval_key = ["symbol", "depth", "lcp_interval"]
    earliest_suffixes = materialize(
        numbered.groupBy(*interval_key).agg(F.min("first").alias("earliest"))
    )
    return lookup(numbered, earliest_suffixes, interval_key).select(
        *RANK_KEY, "repeat", "depth", "earliest"
    )


def _lines() -> Column:
    return when(col("text") == "", array()).otherwise(split("text", LINE_BREAK))


def _lines_outside_spans(lines_col: str) -> Column:
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", size(lines_col))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(lines_col, start + 1, end - start)
        )
    )
