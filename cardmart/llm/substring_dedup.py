"""Deduplicate passages across the corpus using Rabin-Karp hashes of sliding word windows.

Each window has two independent rolling hashes. One selects its shuffle group, and the other, of 63 bits, is
compared within that group. Groups have a fixed size, so the collision probability per window stays around one in
10^12 regardless of corpus size. Every window after the first with the same hash is routed back to its document,
where overlapping windows are merged into maximal intervals.

Duplicates are detected at every stage, starting map-side within each batch, and are then partitioned by document.
This avoids skew even when a passage appears in a third of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from xxhash import xxh3_128_digest

from cardmart.llm import parcels
from cardmart.llm.batches import WordBatch, to_object_array, enumerate_runs, map_batches
from cardmart.llm.corpus import WHITESPACE, estimate_partition_count, prepare_texts
from cardmart.llm.spans import SPANS_TYPE

WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("address", "<u4")]
)
# Sentinel that replaces the hash of a known duplicate window. Real hashes are always odd.
REPEAT = 0
HASH_BASE = 0x9E3779B97F4A7C15
# Documents are partitioned by a multiplicative hash that both Spark and numpy can compute.
ID_MODULUS, ID_FACTOR = 2**31 - 1, 950_706_376

_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 20, group_bytes: int = 16 << 20
) -> DataFrame:
    """Remove from each document's `text` every window of `window_words` words that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then start position, and are matched against the original input. Words
    are compared without normalization and removed along with their trailing whitespace. The output also has
    `n_words`, `n_removed` and the removed `spans` as word indices. A task processes about `group_bytes` of text,
    or the corresponding windows, at a time.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Rows with a null id are
    dropped, duplicate ids count once, and other columns are ignored.
    """
    texts = prepare_texts(docs)
    route = parcels.ShuffleRoute.to(
        estimate_partition_count(texts, group_bytes), WINDOW_DTYPE
    )
    job = _SubstringDedupJob(route, window_words)
    # Sort to make batches deterministic; otherwise a retried task could mark different windows as duplicates.
    windows = map_batches(
        texts.sortWithinPartitions("doc_id"), job.send_windows, parcels.SCHEMA
    )
    grouped_windows = route.deliver(windows, job.mark_repeats)
    duplicates = grouped_windows.applyInArrow(
        lambda group: job.send_repeats(group), parcels.SCHEMA
    )
    doc_group = pmod("doc_id", lit(ID_MODULUS)) * ID_FACTOR % ID_MODULUS % route.groups
    cogrouped = (
        texts.withColumn("group", doc_group)
        .groupBy("group")
        .cogroup(route.deliver(duplicates))
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text string"
    )
    return cogrouped.applyInArrow(
        lambda documents, group: job.cut(documents, group), schema
    )


def compute_rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2^64, of every window of `width` values in O(1) time per window."""
    inverse_powers = np.full(
        len(values), pow(HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.cumulative_sum(values * inverse_powers, include_initial=True)
    powers = np.full(len(values), HASH_BASE, np.uint64).cumprod()
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]


@dataclass(frozen=True)
class _SubstringDedupJob:
    route: parcels.ShuffleRoute
    window_words: int

    def send_windows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids = batch["doc_id"].to_numpy()
        words = WordBatch.of(batch["text"])
        vocabulary, vocab_indices = words.vocabulary()
        digests = b"".join(
            map(xxh3_128_digest, to_object_array(vocabulary.cast(pa.binary())))
        )
        doc_indices, starts = enumerate_runs(
            np.maximum(words.counts - self.window_words + 1, 0)
        )
        batch_offsets = words.bounds[doc_indices] + starts
        match_hashes, partition_hashes = (
            compute_rolling_hashes(word_hashes[vocab_indices], self.window_words)[
                batch_offsets
            ]
            for word_hashes in np.frombuffer(digests, "<u8").reshape(-1, 2).T
        )
        windows = np.empty(len(batch_offsets), WINDOW_DTYPE)
        windows["hash"], windows["address"] = (
            match_hashes | 1,
            (partition_hashes >> 24) % self.route.groups,
        )
        windows["doc_id"], windows["start"] = doc_ids[doc_indices], starts
        return self.route.send(self.mark_repeats(windows), self._home(doc_ids[0]))

    def mark_repeats(self, windows: np.ndarray) -> np.ndarray:
        """Mark all but the earliest window per hash as duplicates and reroute them to their document's group."""
        order = np.argsort(windows["hash"])
        hashes = windows["hash"][order]
        counts = np.diff(
            np.flatnonzero(
                np.r_[True, hashes[1:] != hashes[:-1], True][: len(hashes) + 1]
            )
        )
        match_indices = order[np.repeat(counts > 1, counts) & (hashes != REPEAT)]
        match_indices = match_indices[
            np.lexsort(
                [windows[field][match_indices] for field in ("start", "doc_id", "hash")]
            )
        ]
        dup_indices = match_indices[1:][np.diff(windows["hash"][match_indices]) == 0]
        windows["hash"][dup_indices], windows["address"][dup_indices] = (
            REPEAT,
            self._home(windows["doc_id"][dup_indices]),
        )
        return windows

    def send_repeats(self, group: pa.Table) -> pa.Table:
        windows = self.mark_repeats(self.route.receive(group))
        return pa.table(
            self.route.send(
                _sort_by_position(windows[windows["hash"] == REPEAT]),
                group["group"][0].as_py(),
            )
        )

    def cut(self, documents: pa.Table, group: pa.Table) -> pa.Table:
        duplicates = _sort_by_position(self.route.receive(group))
        doc_ids = documents["doc_id"].to_numpy()
        lower_bounds, upper_bounds = (
            np.searchsorted(duplicates["doc_id"], doc_ids, side)
            for side in ("left", "right")
        )
        spans = [
            self._merged(duplicates["start"][lower:upper])
            for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        n_words, deduplicated_texts = zip(
            *map(_remove_spans, documents["text"].cast(pa.binary()).to_pylist(), spans)
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_words": n_words,
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(spans, _SPANS_TYPE),
                "text": pa.array(deduplicated_texts, pa.string()),
            }
        )

    def _merged(self, starts: np.ndarray) -> list[tuple[int, int]]:
        if not len(starts):
            return []
        gaps = np.flatnonzero(np.diff(starts) > self.window_words)
        return list(
            zip(
                starts[[0, *(gaps + 1)]].tolist(),
                (starts[[*gaps, -1]] + self.window_words).tolist(),
            )
        )

    def _home(self, doc_ids: np.ndarray) -> np.ndarray:
        return doc_ids % ID_MODULUS * ID_FACTOR % ID_MODULUS % self.route.groups


def _sort_by_position(windows: np.ndarray) -> np.ndarray:
    return windows.take(np.lexsort([windows["start"], windows["doc_id"]]))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, bytes]:
    """Return the original word count and the text with the given word spans removed."""
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    offsets = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
    bounds = [
        0,
        *(offsets[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return len(offsets) - 1, b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
