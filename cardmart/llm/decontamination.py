"""Benchmark contamination detection: find passages from evaluation sets in training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from cardmart.llm.corpus import stores_result
from cardmart.llm.phrase_index import PhraseIndex, extract_terms
from cardmart.llm.spans import with_merged_spans
from cardmart.operators.joins import lookup
from cardmart.sources.scratch import materialize, new_scratch_path


@stores_result
def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Index the documents in scratch space and run `measure_contamination` on the index.

    Null or empty text has no words and is reported as uncontaminated. Rows with a null id are dropped, the rest
    are deduplicated by id, and other columns are ignored.
    """
    index = PhraseIndex.build(docs, new_scratch_path(docs.sparkSession, "postings"))
    return measure_contamination(index, items, window_words, slop)


def measure_contamination(
    index: PhraseIndex, items: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Measure the n-gram overlap between each indexed document and the benchmark `items` (`item_id`, `text`).

    Searches for every n-gram of `window_words` words in each item, allowing `slop` inserted words. Shorter items
    are searched for as a single phrase. Returns each document's `n_words`, the word `spans` covered by matches,
    the number of covered words (`n_hit`), and the sorted `item_ids` of the matching items.

    An item with no words matches nothing. Rows that share an `item_id` count as one item. Items with a null id
    contribute to `spans` and `n_hit` but are not listed in `item_ids`.
    """
    ngrams = materialize(_extract_ngrams(items, window_words))
    matches = materialize(index.search(ngrams, slop))
    matched_items = lookup(
        matches.select("doc_id", "phrase").distinct(), ngrams, ["phrase"], probe=matches
    )
    item_ids = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    documents = with_merged_spans(index.lengths(), matches).join(
        item_ids, "doc_id", "left"
    )
    return documents.selectExpr(
        "doc_id",
        "n_words",
        "covered AS n_hit",
        "spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def _extract_ngrams(items: DataFrame, window_words: int) -> DataFrame:
    tokenized = items.select("item_id", extract_terms("text").alias("terms")).where(
        "size(terms) > 0"
    )
    starts = sequence(lit(1), greatest(size("terms") - window_words + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("terms", start, window_words), " ")
    )
    return tokenized.select("item_id", explode(ngrams).alias("phrase")).distinct()
