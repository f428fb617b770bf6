"""Compute exact token counts without materializing tokens.

Texts are split into chunks at arbitrary character offsets. Each chunk is run through the tokenizer's transducer
from every possible entry state, producing a map from entry state to exit state and token count. These maps
compose associatively, so a prefix scan combines a text's maps in a logarithmic number of steps. Processing is
vectorized across all chunks in a batch, whether they come from many short texts or a single long one.
"""

from __future__ import annotations

from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cardmart.llm.batches import (
    to_object_array,
    sizes_to_offsets,
    enumerate_runs,
    map_batches,
)
from cardmart.llm.corpus import prepare_texts
from cardmart.llm.transducer import END_SYMBOL, START_STATE, Transducer
from cardmart.llm.vocabulary import VocabularyBroadcast, broadcast_vocabulary

STATE_BITS = 32
# Detects unsupported model types, which encode this text differently from BPE with byte fallback.
_MODEL_PROBE = "Antidisestablishmentarians   reorganised 1234 thitherward unsympathetically, \U0010fffd\U0010fffd\n"


class StateMaps(NamedTuple):
    """One row per chunk and one column per entry state. `exits` holds column indices into the next chunk's row."""

    exits: np.ndarray
    counts: np.ndarray


def count_tokens(
    docs: DataFrame, model_path: str, chunk_chars: int = 1000
) -> DataFrame:
    """Return `n_bytes` and `n_tokens` per document for a SentencePiece BPE model, excluding BOS and EOS tokens.

    `running_tokens` is the cumulative count of completed tokens after every `chunk_chars` normalized characters,
    for truncating a text to a token budget. Null or empty texts have zero tokens. Rows with a null id are
    dropped, ids are deduplicated, and other columns are ignored. The texts are not shuffled.
    """
    model = broadcast_vocabulary(docs.sparkSession, model_path)
    schema = "doc_id long, n_bytes long, n_tokens long, running_tokens array<long>"
    return map_batches(
        prepare_texts(docs), partial(_count_batch, model, chunk_chars), schema
    )


class TokenCounter:
    """In-memory token counter. SentencePiece supplies only the vocabulary and the normalizer."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        self._machine = Transducer(
            {processor.id_to_piece(i): processor.get_score(i) for i in normal_ids}
        )
        if self.running_counts([_MODEL_PROBE], len(_MODEL_PROBE))[0][-1] != len(
            processor.encode(_MODEL_PROBE)
        ):
            raise ValueError("only BPE models with byte fallback can be compiled")

    def running_counts(
        self, texts: list[str], chunk_chars: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's cumulative token counts per chunk, and the text offsets into it."""
        self._machine.limit_memory()
        texts = [self._model.normalize(text) for text in texts]
        lengths = np.array([len(text) + 1 for text in texts])
        offsets = sizes_to_offsets(lengths)
        symbols = np.frombuffer(bytearray("\0".join([*texts, ""]), "utf-32-le"), "<i4")
        symbols[offsets[1:] - 1] = END_SYMBOL

        chunks_per_text = -(-lengths // chunk_chars)
        text_idx, chunk_positions = enumerate_runs(chunks_per_text)
        starts = offsets[text_idx] + chunk_positions * chunk_chars
        sizes = np.minimum(chunk_chars, offsets[text_idx + 1] - starts)
        maps = self._state_maps(symbols, starts, sizes, chunk_positions * chunk_chars)
        return prefix_scan(maps, chunk_positions).counts[:, 0], sizes_to_offsets(
            chunks_per_text
        )

    def _state_maps(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        char_offsets: np.ndarray,
    ) -> StateMaps:
        """Run each chunk from its entry states. `char_offsets` holds each chunk's offset within its text.

        An entry is a packed (chunk, state) pair. Entries are added until every exit state of a chunk is an
        entry state of the next.
        """
        has_next = np.append(char_offsets[1:] > 0, False)
        entries = exits = counts = np.zeros(0, np.int64)
        frontier = self._likely_entries(symbols, starts, char_offsets)
        while len(frontier):
            chunk_idx, states = np.divmod(frontier, 1 << STATE_BITS)
            states, emitted = self._machine.run(
                symbols, starts[chunk_idx], sizes[chunk_idx], states
            )
            reached = np.where(
                has_next[chunk_idx], (chunk_idx + 1) << STATE_BITS | states, frontier
            )
            entries = np.append(entries, frontier)
            exits = np.append(exits, reached)
            counts = np.append(counts, emitted)
            frontier = np.setdiff1d(reached, entries)

        order = np.argsort(entries)
        chunk_idx, col_idx = enumerate_runs(np.bincount(entries >> STATE_BITS))
        maps = StateMaps(*np.zeros((2, len(starts), col_idx.max() + 1), np.int64))
        maps.exits[chunk_idx, col_idx] = col_idx[
            np.searchsorted(entries[order], exits[order])
        ]
        maps.counts[chunk_idx, col_idx] = counts[order]
        return maps

    def _likely_entries(
        self, symbols: np.ndarray, starts: np.ndarray, char_offsets: np.ndarray
    ) -> np.ndarray:
        """Find candidate entry states using short lookbacks, trying enough offsets to hit a token boundary."""
        max_piece_len = self._machine.longest_piece
        chunk_idx, extra_chars = enumerate_runs(
            np.where(char_offsets > 0, max_piece_len, 1)
        )
        lookback = np.minimum(max_piece_len + extra_chars, char_offsets[chunk_idx])
        states, _ = self._machine.run(
            symbols,
            starts[chunk_idx] - lookback,
            lookback,
            np.full(len(chunk_idx), START_STATE),
        )
        return np.unique(chunk_idx << STATE_BITS | states)


def prefix_scan(maps: StateMaps, chunk_positions: np.ndarray) -> StateMaps:
    """Compose each chunk's map with those of the preceding chunks in its text (Hillis and Steele, CACM 1986)."""
    exits = maps.exits.copy()
    counts = maps.counts.copy()
    for level in range(int(chunk_positions.max()).bit_length()):
        right_idx = np.flatnonzero(chunk_positions >= 1 << level)
        left_idx = right_idx - (1 << level)
        left_exits = exits[left_idx]
        counts[right_idx] = counts[left_idx] + np.take_along_axis(
            counts[right_idx], left_exits, axis=1
        )
        exits[right_idx] = np.take_along_axis(exits[right_idx], left_exits, axis=1)
    return StateMaps(exits, counts)


@cache
def _get_cached_counter(model: bytes) -> TokenCounter:
    """Return a per-process counter so that compiled transitions are reused across tasks."""
    return TokenCounter(model)


def _count_batch(
    model: VocabularyBroadcast, chunk_chars: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    running_counts, offsets = _get_cached_counter(model.value).running_counts(
        to_object_array(batch["text"]), chunk_chars
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_tokens": running_counts[offsets[1:] - 1],
            "running_tokens": pa.ListArray.from_arrays(offsets, running_counts),
        }
    )
