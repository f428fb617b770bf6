"""The two feature views used to score document quality, each a sparse vector of hashed features.

The content view encodes a text's words and punctuation. The metadata view encodes document fields, such as source
and language, along with layout statistics, but none of the words.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, pmod, xxhash64
from xxhash import xxh32_intdigest

from cardmart.llm.batches import (
    WordBatch,
    to_object_array,
    sizes_to_offsets,
    from_binary_array,
    map_batches,
    to_binary_array,
)
from cardmart.llm.corpus import prepare_texts

VIEWS = CONTENT, METADATA = "content", "metadata"
NUM_BUCKETS = 1 << 20
FEATURE_DTYPE = np.dtype([("bucket", "<u4"), ("value", "<f2")])
# Feature bucket for a word that repeats the previous word.
REPEATED_WORD_BUCKET = 0
# Each statistic is discretized into one coarse and one fine bin.
BINS_PER_DOUBLING = (1, 3)
# The relative frequencies of these character classes describe a document's layout.
CHARACTER_CLASSES = {
    "capitals": ascii_uppercase,
    "digits": digits,
    "stops": ".,",
    "symbols": punctuation.replace(".", "").replace(",", ""),
    "spaces": " \t",
    "line_breaks": "\n",
}


def extract_feature_views(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each document's `content` and `metadata` features as arrays of `FEATURE_DTYPE`.

    A null field value is treated as its own category.
    """
    field_buckets = [
        pmod(xxhash64(lit(field), field), lit(NUM_BUCKETS)) for field in fields
    ]
    prepared = prepare_texts(docs, *fields).select(
        "doc_id", "text", array(*field_buckets).cast("array<long>").alias("fields")
    )
    return map_batches(
        prepared, _featurize_batch, f"doc_id long, {CONTENT} binary, {METADATA} binary"
    )


def _featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = WordBatch.of(batch["text"])
    content, offsets = _extract_content_features(words)
    lexical_diversity = np.diff(offsets) / np.maximum(words.counts, 1)
    field_buckets = batch["fields"].flatten().to_numpy().reshape(len(batch), -1)
    buckets = np.column_stack(
        [
            field_buckets,
            *_to_log_bins({"variety": lexical_diversity, **_layout(batch["text"])}),
        ]
    )
    metadata = to_binary_array(
        _build_feature_array(buckets.ravel(), buckets.shape[1] ** -0.5),
        np.arange(len(offsets)) * buckets.shape[1],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            CONTENT: to_binary_array(content, offsets),
            METADATA: metadata,
        }
    )


def _extract_content_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Compute sqrt-scaled relative frequencies of lowercased words, trailing punctuation and consecutive repeats."""
    vocabulary, indices = words.vocabulary()
    word_buckets = _hash_to_buckets(
        to_object_array(
            pc.ascii_trim(pc.utf8_lower(vocabulary), punctuation).cast(pa.binary())
        )
    )
    word_bytes, offsets = from_binary_array(vocabulary, np.uint8)
    last_bytes = word_bytes[offsets[1:] - 1]
    ends_with_punct = np.isin(last_bytes, list(punctuation.encode()))[indices]

    base_keys = np.repeat(np.arange(len(words.counts)) * NUM_BUCKETS, words.counts)
    term_keys = base_keys + word_buckets[indices]
    punct_keys = base_keys[ends_with_punct] + last_bytes[indices[ends_with_punct]]
    repeat_keys = base_keys[1:][term_keys[1:] == term_keys[:-1]] + REPEATED_WORD_BUCKET
    keys, counts = np.unique(
        np.concatenate([term_keys, punct_keys, repeat_keys]), return_counts=True
    )
    doc_indices, buckets = np.divmod(keys, NUM_BUCKETS)
    features = _build_feature_array(
        buckets, np.sqrt(counts / words.counts[doc_indices])
    )
    return features, sizes_to_offsets(
        np.bincount(doc_indices, minlength=len(words.counts))
    )


def _layout(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes, offsets = from_binary_array(texts, np.uint8)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(text_bytes, offsets[1:-1])
        ]
    )
    sizes = np.diff(offsets)
    class_counts = {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in CHARACTER_CLASSES.items()
    }
    return {
        "size": sizes,
        **{name: count / np.maximum(sizes, 1) for name, count in class_counts.items()},
    }


def _to_log_bins(stats: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Map each statistic to hashed log-scale bins. The scale flattens out for ratios below about 0.5%."""
    return [
        (
            xxh32_intdigest(f"{name}/{bins}".encode())
            + np.floor(bins * np.log2(values + 0.005)).astype(int)
        )
        % NUM_BUCKETS
        for name, values in stats.items()
        for bins in BINS_PER_DOUBLING
    ]


def _hash_to_buckets(terms: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh32_intdigest, terms), np.int64, len(terms)) % NUM_BUCKETS


def _build_feature_array(buckets: np.ndarray, values: np.ndarray | float) -> np.ndarray:
    features = np.empty(len(buckets), FEATURE_DTYPE)
    features["bucket"], features["value"] = buckets, values
    return features
