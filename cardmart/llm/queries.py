"""Queries that run each training-data operator on a directory's `documents.parquet` with production settings.

Where an operator returns texts or token ids, most queries return their digests instead. Tokenizer files are
loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from cardmart.llm.decontamination import find_contamination
from cardmart.llm.exact_dedup import exact_duplicate_groups
from cardmart.llm.line_dedup import remove_repeated_lines
from cardmart.llm.packing import pack_documents
from cardmart.llm.quality import score_documents
from cardmart.llm.secret_scan import SECRET_FORMATS, SECRET_KINDS, NOVEL, scan_secrets
from cardmart.llm.simhash import near_duplicate_groups
from cardmart.llm.substring_dedup import remove_repeated_passages
from cardmart.llm.token_counts import count_tokens
from cardmart.llm.token_files import read_token_files, write_token_files
from cardmart.sources.files import escape_glob
from cardmart.sources.scratch import new_scratch_path

COUNTING_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the model's context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_MODEL, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files in scratch space, then read them back and return one row per document."""
    output_path = new_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, tokenizer_path, END_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities, and whether to keep it."""
    return score_documents(
        read_table(spark, data_dir, "documents"), read_quality_labels(spark, data_dir)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier 20-word passage, and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its known-format findings, and all finding spans.

    A span covers the full match, so an assignment's span includes the keyword being assigned to.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        end = finding["end"]
        rank = array_position(lit(list(SECRET_KINDS)), kind)
        return struct(start, rank, end, concat_ws(":", kind, start, end).alias("span"))

    def format_spans(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["span"], ","
        )

    counts = {
        kind: size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
        for kind in (*SECRET_FORMATS, NOVEL)
    }
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[counts[kind] for kind in SECRET_FORMATS],
        sha2(format_spans(filter_findings(*SECRET_FORMATS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        counts[NOVEL],
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` into training sequences and return the segments, with a checksum in place of their token ids."""
    segments = pack_documents(
        docs,
        get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        END_ID,
        SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels as the quality classifier's boolean targets, `low_quality` and `toxic`."""
    labels = read_table(spark, data_dir, "labels")
    return labels.selectExpr(
        "doc_id", "quality = 0 AS low_quality", "toxic = 1 AS toxic"
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)
