"""Exact deduplication by block naming (Karp, Miller and Rosenberg, STOC 1972). No Python runs on the executors.

Texts are split into fixed-size blocks. Sorting groups identical blocks, and each gets the rank of the first block
in its group as a content id (the `name` column). Adjacent ids are then paired and assigned new ids the same way,
level by level, until each document has a single root id. Ids come from comparing content, so different texts can
never collide; hashes are only used for partitioning. The text is shuffled once, and each level is half the size
of the previous one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cardmart.llm.corpus import WHITESPACE, stores_result, prepare_texts
from cardmart.operators.joins import lookup
from cardmart.sources.scratch import materialize

# A content value is salted across tasks if its row count exceeds both this and the average rows per task.
MIN_SPLIT_ROWS = 100


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


@stores_result
def exact_duplicate_groups(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose text is identical after removing whitespace.

    Returns `keep_id`, `group_size`, `kept` and `text_sha256` for each document. Each group keeps the text with
    the most characters, breaking ties by smallest `doc_id`. The digest is computed on the text without
    whitespace; it is provided for matching across corpora and is not used for grouping.

    Null, empty and blank texts form one group. Rows with a null id are dropped, the rest are deduplicated by id,
    and other columns are ignored.
    """
    content = remove_whitespace(col("text")).cast("binary")
    normalized = prepare_texts(docs).select(
        "doc_id", length("text").alias("n_chars"), content.alias("content")
    )
    offsets = sequence(lit(1), greatest(length("content"), lit(1)), lit(block_bytes))
    blocks = transform(
        offsets, lambda offset: substring("content", offset, block_bytes)
    )
    hashes = transform(blocks, lambda block: xxhash64(block))
    doc_metadata = materialize(
        normalized.select(
            "doc_id",
            "n_chars",
            sha2("content", 256).alias("text_sha256"),
            hashes.alias("hashes"),
        )
    )

    block_rows = normalized.withColumn("parts", size(offsets))
    block_rows = block_rows.select(
        "doc_id", "parts", posexplode(blocks).alias("place", "content")
    )
    root_ids = _get_root_ids(
        _assign_content_ids(
            block_rows, doc_metadata.select(explode("hashes").alias("hash"))
        )
    )

    keyed_docs = materialize(doc_metadata.drop("hashes").join(root_ids, "doc_id"))
    keep_id = min_by("doc_id", struct(-col("n_chars"), "doc_id"))
    groups = keyed_docs.groupBy("level", "name").agg(
        keep_id.alias("keep_id"), count("*").alias("group_size")
    )
    grouped_docs = lookup(keyed_docs, materialize(groups), ["level", "name"])
    return grouped_docs.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def _get_root_ids(content_ids: DataFrame) -> DataFrame:
    """Reduce each document to a single root id (`name`) and return it with the `level` at which it was reached."""
    level_roots = []
    while True:
        level_roots.append(
            content_ids.where("parts = 1").select(
                "doc_id", lit(len(level_roots)).alias("level"), "name"
            )
        )
        pairs = materialize(_pair_adjacent_ids(content_ids.where("parts > 1")))
        if pairs.isEmpty():
            return reduce(DataFrame.union, level_roots)
        content_ids = _assign_content_ids(
            pairs, pairs.select(xxhash64("content").alias("hash"))
        )


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Pair adjacent content ids to form the next level's blocks. A trailing unpaired id is paired with null."""
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    pairs = content_ids.groupBy("doc_id", "parts", expr("place DIV 2 AS pair"))
    pairs = pairs.agg(struct(left.alias("left"), right.alias("right")).alias("content"))
    return pairs.selectExpr(
        "doc_id", "(parts + 1) DIV 2 AS parts", "pair AS place", "content"
    )


def _assign_content_ids(blocks: DataFrame, hashes: DataFrame) -> DataFrame:
    """Replace each `content` with an integer id (`name`). `hashes` holds the content hashes and is cheaper to scan.

    To handle skew, very frequent values are salted across several tasks. Each salt bucket assigns its own id and
    keeps one representative row. The ids are then reconciled by taking the minimum across equal representatives.
    """
    salted = blocks.join(
        broadcast(_find_hot_hashes(hashes)), xxhash64("content") == col("hash"), "left"
    )
    salted = salted.select(
        *blocks.columns, pmod(xxhash64("doc_id", "place"), "ways").alias("salt")
    )
    partition_key = ("content", "salt")
    ranked = materialize(
        salted.repartition(*partition_key)
        .sortWithinPartitions(*partition_key)
        .withColumn("rank", monotonically_increasing_id())
        .withColumn("name", F.min("rank").over(Window.partitionBy(*partition_key)))
        .withColumn(
            "specimen", expr("IF(salt IS NOT NULL AND rank = name, content, NULL)")
        )
        .select("doc_id", "parts", "place", "name", "specimen")
    )
    min_id = F.min("name").over(Window.partitionBy("specimen"))
    # Small enough to broadcast: at most two representative rows per shuffle partition.
    id_map = broadcast(
        ranked.where("specimen IS NOT NULL").select("name", min_id.alias("lowest"))
    )
    return ranked.join(id_map, "name", "left").selectExpr(
        "doc_id", "parts", "place", "coalesce(lowest, name) AS name"
    )


def _find_hot_hashes(hashes: DataFrame) -> DataFrame:
    """Return each skewed `hash` and its number of salt buckets (`ways`), fewer than the number of shuffle partitions."""
    num_partitions = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(hashes.count() // num_partitions, MIN_SPLIT_ROWS)
    hot_hashes = hashes.groupBy("hash").count().where(col("count") > skew_threshold)
    return hot_hashes.select("hash", ceil(col("count") / skew_threshold).alias("ways"))
