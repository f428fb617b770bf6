"""Utilities for word or line spans within documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    sort_array,
    struct,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def with_merged_spans(documents: DataFrame, ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent (`start`, `end`) ranges into `spans` of total length `covered`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        ranges.select(
            "doc_id", "start", "end", (col("start") > prev_max_end).alias("opens")
        )
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("range")).alias("spans"),
            expr("sum(range.end - range.start) AS covered"),
        )
    )
    joined = documents.join(spans, "doc_id", "left").fillna({"covered": 0})
    return joined.withColumn(
        "spans", coalesce(col("spans").cast(SPANS_TYPE), array().cast(SPANS_TYPE))
    )
