"""Suggest repairs for names in which the source system replaced each accented letter with '?'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    min_by,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
)

from cardmart import columns as c
from cardmart.operators.joins import lookup
from cardmart.sources.scratch import materialize

NON_ASCII = r"[^\x00-\x7F]"


def build_spelling_lookup(members: DataFrame) -> DataFrame:
    """Map each corrupted `word` to the most frequent accented `spelling` that could have produced it."""
    words = members.select(explode(split(c.MEMBER_NAME, " ")).alias("spelling"))
    accented = words.where(
        col("spelling").rlike(NON_ASCII) & ~col("spelling").contains("?")
    )
    counts = accented.groupBy("spelling").count()
    return counts.groupBy(regexp_replace("spelling", NON_ASCII, "?").alias("word")).agg(
        min_by("spelling", struct(-col("count"), "spelling")).alias("spelling")
    )


def repair_names(members: DataFrame) -> DataFrame:
    """Return members whose name contains '?', with a suggested name that replaces corrupted words where possible.

    The vocabulary comes from other members' names, so no dictionary is needed. Stored names are not modified.
    """
    corrupted = members.where(col(c.MEMBER_NAME).contains("?"))
    words = corrupted.select(
        c.MEMBER_ID, posexplode(split(c.MEMBER_NAME, " ")).alias("position", "word")
    )
    matched = lookup(
        words, materialize(build_spelling_lookup(members)), ["word"], "left"
    )
    word_struct = struct(
        "position", "word", coalesce("spelling", "word").alias("repaired")
    )
    names = matched.groupBy(c.MEMBER_ID).agg(
        sort_array(collect_list(word_struct)).alias("words"),
        count("spelling").cast("int").alias("words_repaired"),
        count_if(isnull("spelling") & col("word").contains("?"))
        .cast("int")
        .alias("words_left"),
    )
    return names.select(
        c.MEMBER_ID,
        array_join("words.word", " ").alias(c.MEMBER_NAME),
        array_join("words.repaired", " ").alias("repaired_name"),
        "words_repaired",
        "words_left",
    )
