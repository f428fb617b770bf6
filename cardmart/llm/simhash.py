"""Near-duplicate document detection with SimHash (Charikar, STOC 2002)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from cardmart.llm.batches import (
    WordBatch,
    enumerate_runs,
    from_binary_array,
    map_batches,
)
from cardmart.llm.corpus import stores_result, prepare_texts
from cardmart.llm.popcount_grid import find_spanning_edges
from cardmart.operators.graphs import connected_components
from cardmart.operators.joins import lookup
from cardmart.sources.scratch import materialize

SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@stores_result
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the smallest `doc_id` in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance `max_distance`. The search is
    exact. Fingerprints are deduplicated first, so any number of identical copies is searched as a single point.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Rows with a null id are
    dropped, duplicate ids count once, and other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    labeled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = materialize(
        labeled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    groups = lookup(labeled, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's 64-bit `fingerprint` by strict bitwise majority vote over its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms
    a single shingle.
    """
    return map_batches(
        prepare_texts(docs),
        partial(_fingerprint_batch, shingle_words),
        "doc_id long, fingerprint long",
    )


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = WordBatch.of(pc.ascii_lower(batch["text"]))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_indices, positions = enumerate_runs(shingle_counts)
    starts = words.bounds[doc_indices] + positions
    ends = np.minimum(starts + shingle_words, words.bounds[doc_indices + 1])

    # Append a space to each word so that every shingle is a slice of the same buffer.
    word_buffer, offsets = from_binary_array(
        pc.binary_join_element_wise(words.values, "", " "), np.uint8
    )
    content = word_buffer.tobytes()
    slices = zip(memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
    hashes = np.fromiter(
        (xxh64_intdigest(content[start:end], SEED) for start, end in slices),
        "<u8",
        len(starts),
    )

    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(batch)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "fingerprint": majority_bits.view("<i8").ravel()}
    )
