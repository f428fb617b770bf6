"""A positional inverted index over documents, with exact phrase and proximity search. No Python runs on executors.

The index is partitioned by document: each task writes one segment, with its postings clustered by term. Building
the index therefore shuffles no text, and a frequent term's posting list is spread across all segments.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    count,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from cardmart.llm.corpus import prepare_texts
from cardmart.operators.joins import lookup
from cardmart.sources.files import escape_glob
from cardmart.sources.scratch import materialize

# After ASCII lowercasing, a word is a run of digits, letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
POSTINGS_SCHEMA = "term_key int, term string, doc_id long, position int"
# Broadcast thresholds for the phrases and the candidate documents. Larger inputs use a shuffle join.
MAX_BROADCAST_BYTES = 64 << 20
MAX_BROADCAST_DOCUMENTS = 2_000_000
_ROW_BYTES = 64


def extract_terms(text: str) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD), 0
    )


class PhraseIndex:
    """An index backed by the postings stored under `path`, reusable across searches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.postings = spark.read.schema(POSTINGS_SCHEMA).parquet(escape_glob(path))

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PhraseIndex:
        """Index every word of every document. A document with no words gets a single posting with a null term."""
        words = prepare_texts(docs).select(
            "doc_id", posexplode_outer(extract_terms("text")).alias("position", "term")
        )
        postings = words.select(
            F.hash("term").alias("term_key"), "term", "doc_id", "position"
        )
        # A single integer sort key lets Spark use radix sort.
        postings.sortWithinPartitions("term_key").write.parquet(path)
        return cls(docs.sparkSession, path)

    def lengths(self) -> DataFrame:
        """Return the word count (`n_words`) of each document."""
        return self.postings.groupBy("doc_id").agg(count("position").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches (`phrase`, `doc_id`, `start`, `end`) of each `phrase` (terms joined by single spaces).

        Terms must appear in order, with at most `slop` intervening words in total. Positions are word offsets,
        and `end` is the exclusive end of the shortest match that begins at `start`.

        The posting lists of a phrase's two rarest terms are intersected first, so the longer lists of its other
        terms are only needed for the few candidate documents that remain.
        """
        terms = (
            phrases.select("phrase")
            .distinct()
            .select("phrase", posexplode(split("phrase", " ")))
        )
        query_terms = materialize(
            terms.toDF("phrase", "offset", "term").withColumn(
                "term_key", F.hash("term")
            )
        )
        size_bytes = (
            query_terms.agg(
                F.sum(octet_length("phrase") + octet_length("term") + _ROW_BYTES)
            ).first()[0]
            or 0
        )
        search = _PhraseSearch(
            self.postings,
            query_terms,
            slop,
            broadcast=size_bytes <= MAX_BROADCAST_BYTES,
        )
        return search.completed(
            materialize(search.candidates(materialize(search.rarest_terms())))
        )


class _PhraseSearch:
    """The stages of one search. `query_terms` has a row per `term` of each `phrase`, with the term's `offset`."""

    def __init__(
        self, postings: DataFrame, query_terms: DataFrame, slop: int, broadcast: bool
    ) -> None:
        self._postings = postings
        self._slots = query_terms
        self._slop = slop
        self._broadcast = broadcast

    def rarest_terms(self) -> DataFrame:
        """Return each phrase's rarest term with its `offset`, and the second rarest with its `gap` from the first."""
        query_postings = self._join(
            self._postings,
            self._slots.select("term_key").distinct(),
            ["term_key"],
            "left_semi",
        )
        term_counts = lookup(
            self._slots,
            query_postings.groupBy("term_key").count(),
            ["term_key"],
            "left",
        ).fillna({"count": 0})
        terms_by_frequency = sort_array(
            collect_list(struct("count", "term_key", "offset"))
        ).alias("terms")
        return (
            term_counts.groupBy("phrase")
            .agg(terms_by_frequency)
            .selectExpr(
                "phrase",
                "terms[0] AS first",
                "coalesce(get(terms, 1), terms[0]) AS second",
            )
            .where("first.count > 0")
            .selectExpr(
                "phrase",
                "first.term_key",
                "first.offset",
                "second.term_key AS second_key",
                "second.offset - first.offset AS gap",
            )
        )

    def candidates(self, rarest_terms: DataFrame) -> DataFrame:
        """Find candidate `start` positions for each phrase from its two rarest terms.

        Phrases with the same term pair and gap share one posting list intersection.
        """
        pair_keys = ["term_key", "second_key", "gap"]
        postings = self._postings.drop("term")
        first_postings = self._join(
            postings.withColumnRenamed("position", "anchor"),
            rarest_terms.select(pair_keys).distinct(),
            pair_keys[:1],
        )
        expected = first_postings.withColumn(
            "position", self._shifted(expr("anchor + gap"), -self._slop, self._slop)
        )
        second_keys = rarest_terms.select("second_key").distinct()
        second_postings = self._join(
            postings.withColumnRenamed("term_key", "second_key"),
            second_keys,
            ["second_key"],
        )
        pair_matches = expected.join(
            second_postings, ["doc_id", "position", "second_key"], "left_semi"
        )
        start = self._shifted(expr("anchor - offset"), -self._slop, 0)
        return (
            self._join(pair_matches, rarest_terms, pair_keys)
            .select("phrase", "doc_id", start.alias("start"))
            .distinct()
        )

    def completed(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates against the offset-adjusted postings of all their terms, comparing text, not hashes."""
        postings = self._postings
        doc_ids = candidates.select("doc_id").distinct()
        if doc_ids.count() <= MAX_BROADCAST_DOCUMENTS:
            postings = postings.join(F.broadcast(doc_ids), "doc_id", "left_semi")
        postings = self._join(
            postings,
            self._slots.select("term_key").distinct(),
            ["term_key"],
            "left_semi",
        )

        expected = self._join(candidates, self._slots.drop("term_key"), ["phrase"])
        expected = expected.withColumn(
            "position", self._shifted(expr("start + offset"), 0, self._slop)
        )
        term_matches = expected.where("offset > 0 OR position = start").join(
            postings, ["doc_id", "position", "term"]
        )
        sorted_postings = sort_array(collect_list(struct("offset", "position")))
        match_state = aggregate(
            sorted_postings, expr("struct(0 AS terms, 0 AS end)"), _advance_phrase_match
        ).alias("walk")
        match_states = term_matches.groupBy("phrase", "doc_id", "start").agg(
            match_state
        )
        return match_states.where("walk.terms = size(split(phrase, ' '))").select(
            "phrase", "doc_id", "start", "walk.end"
        )

    def _join(
        self, rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join to `table`, broadcasting it if the query terms fit. `table` must be no larger than the query terms."""
        return (
            rows.join(F.broadcast(table), keys, how)
            if self._broadcast
            else lookup(rows, table, keys, how)
        )

    @staticmethod
    def _shifted(position: Column, min_shift: int, max_shift: int) -> Column:
        return (
            position
            if min_shift == max_shift
            else explode(sequence(position + min_shift, position + max_shift))
        )


def _advance_phrase_match(walk: Column, posting: Column) -> Column:
    """Advance the match state `walk` on the first occurrence of the next term after those already matched."""
    is_next_term = (posting["offset"] == walk["terms"]) & (
        posting["position"] >= walk["end"]
    )
    next_state = struct(
        (walk["terms"] + 1).alias("terms"), (posting["position"] + 1).alias("end")
    )
    return when(is_next_term, next_state).otherwise(walk)
