"""Helpers for normalizing a document table as operator input and filtering it by operator results."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)

from cardmart.sources.files import escape_glob
from cardmart.sources.scratch import new_scratch_path, scratch_scope

# Word delimiters (ASCII whitespace).
WHITESPACE = " \t\n\x0b\x0c\r"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the row with the lexicographically greatest text.

    Ids are usually unique, so this checks the id column first and only shuffles the text if there are duplicates.
    """
    docs = docs.where("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs
    row_structs = docs.select("doc_id", struct("*").alias("row"))
    sort_key = struct(coalesce("row.text", lit("")), to_json("row"))
    return (
        row_structs.groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select a unique `doc_id` and a non-null, valid UTF-8 `text`, followed by `extra_columns`."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_columns)
    )


def filter_by_doc_ids(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose `doc_id` is in `selected_docs`, with all columns unchanged."""
    docs = deduplicate_by_id(docs)
    ids = selected_docs.select(col("doc_id").alias("chosen_id"))
    return docs.join(ids, docs["doc_id"] == ids["chosen_id"], "left_semi")


def estimate_partition_count(texts: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions needed for each to hold about `partition_bytes` of text."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    return math.ceil(total_bytes / partition_bytes)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result in scratch space and clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark, "result")
        with scratch_scope(spark):
            result = operator(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(escape_glob(path))

    return wrapper
