"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. Every stage except the last filters `docs` and passes all columns through unchanged, including
extra columns that the operators don't use. All stages treat null text as empty, drop rows with a null `doc_id`,
deduplicate by `doc_id`, and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.llm.corpus import filter_by_doc_ids, stores_result
from cardmart.llm.decontamination import find_contamination
from cardmart.llm.exact_dedup import exact_duplicate_groups
from cardmart.llm.quality import score_documents
from cardmart.llm.queries import build_packing_layout, read_quality_labels, read_table
from cardmart.llm.simhash import near_duplicate_groups
from cardmart.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic. If none of `docs` is labeled, keep them all."""
    return filter_by_doc_ids(
        docs, score_documents(docs, read_quality_labels(spark, sf_dir)).where("keep")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest ID."""
    return filter_by_doc_ids(docs, exact_duplicate_groups(docs).where("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, keeping the lowest ID in each group."""
    return filter_by_doc_ids(
        docs, near_duplicate_groups(docs).where("doc_id = component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return filter_by_doc_ids(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where(
            "n_hit = 0"
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per document segment."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in scratch space for the next stage to read."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@stores_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)
