from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

import corpus_pipeline
from cardmart.llm.queries import read_table
from cardmart.sources.scratch import materialize
from tests.llm.corpora import collect_by_id

INJECTED_DOC_IDS = range(10**6, 10**6 + 5)
CLEAN, POOR, EXACT_COPY, NEAR_COPY, LEAK = INJECTED_DOC_IDS


@pytest.fixture(scope="module")
def planted_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write the sample's shorter documents, injecting one for each filter to drop and one that passes all filters."""
    output_dir = tmp_path_factory.mktemp("planted")
    docs_df, labels_df, benchmark_df = (
        read_table(spark, sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    docs_df = docs_df.where("n_chars < 3500")
    high_quality_rows = (
        docs_df.join(labels_df.where("quality = 1 AND toxic = 0"), "doc_id")
        .orderBy(desc("n_chars"), "doc_id")
        .take(2)
    )
    clean_text, other_text = (
        " ".join(reversed(row.text.split(" "))) for row in high_quality_rows
    )
    texts = [
        clean_text,
        other_text.upper().replace(" ", "!! "),
        clean_text.replace(" ", "", 1),
        clean_text.replace("e", "E", 1),
        f"{other_text} {benchmark_df.orderBy('item_id').first().text}",
    ]
    rows = [
        (
            doc_id,
            text,
            high_quality_rows[0].lang,
            high_quality_rows[0].source,
            len(text),
        )
        for doc_id, text in zip(INJECTED_DOC_IDS, texts)
    ]
    docs_df = docs_df.union(spark.createDataFrame(rows, docs_df.schema))
    for name, df in {
        "documents": docs_df,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_filter_drops_its_injected_doc_and_remaining_docs_are_packed(
    spark, planted_dir, monkeypatch, token_ids
):
    stage_inputs = []

    def capture_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(
                collect_by_id(docs, "text", "lang", "source", "n_chars")
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    token_counts_df = (
        corpus_pipeline.run(spark, planted_dir)
        .groupBy("doc_id")
        .agg(F.sum("length").alias("tokens"))
    )
    for before, after, expected_dropped_id in zip(
        stage_inputs, stage_inputs[1:], [POOR, EXACT_COPY, NEAR_COPY, LEAK]
    ):
        assert after.items() <= before.items()
        assert (before.keys() - after.keys()) & set(INJECTED_DOC_IDS) == {
            expected_dropped_id
        }
    assert CLEAN in stage_inputs[-1] and len(stage_inputs[-1]) > 0.6 * len(
        stage_inputs[0]
    )
    assert collect_by_id(token_counts_df, "tokens") == {
        doc_id: len(token_ids(text)) for doc_id, (text, *_) in stage_inputs[-1].items()
    }


def test_all_stages_handle_edge_cases(spark, odd, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    spark.createDataFrame([(1, "one")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    docs_df = odd.docs.where("doc_id IS DISTINCT FROM 12")
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df.union(docs_df), str(tmp_path)))
        assert docs_df.dtypes == odd.docs.dtypes
    expected_ids = odd.texts.keys() & {3, 5, 6, 7, 10, 11, 13, -(2**63), 2**63 - 1}
    assert (
        expected_ids - {2**63 - 1}
        <= collect_by_id(docs_df, "text").keys()
        <= expected_ids
    )
    assert {
        row.doc_id for row in packing_stage(spark, docs_df, str(tmp_path)).collect()
    } == collect_by_id(docs_df, "text").keys()
