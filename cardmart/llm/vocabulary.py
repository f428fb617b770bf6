"""Broadcast a tokenizer and encode texts on the executors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cardmart.llm.batches import (
    WordBatch,
    to_object_array,
    enumerate_runs,
    from_binary_array,
    to_binary_array,
)
from cardmart.llm.corpus import WHITESPACE

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_TABLE_BYTES = 40 << 20
WORDS_PER_CALL = 128
# Single-token delimiter that rarely occurs in text. Words that contain it are encoded individually.
WORD_MARKER = "\x01"
_BYTE_WEIGHTS = np.random.default_rng(0).integers(0, 2**64, 64, np.uint64)

VocabularyBroadcast = Broadcast[bytes]


def broadcast_vocabulary(spark: SparkSession, path: str) -> VocabularyBroadcast:
    """Broadcast the contents of a tokenizer file, so the file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class WordTable:
    """Arrow-backed cache of words and their token `ids`, with bulk lookups at a quarter of the memory of a dict."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index, or -1 if absent. Words are compared to rule out hash collisions."""
        if not len(self._rows):
            return np.full(len(words), -1)
        order, hashes = _hash_and_sort(words)
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        return np.where(
            to_object_array(pc.equal(self._words.take(rows), words)), rows, -1
        )

    def add(self, words: pa.Array, ids: list[pa.Array]) -> np.ndarray:
        """Append words with their token ids and return their row indices."""
        order, hashes = _hash_and_sort(words)
        rows = len(self._words) + np.arange(len(words))
        positions = np.searchsorted(self._hashes, hashes)
        self._hashes, self._rows = np.insert(
            self._hashes, positions, hashes
        ), np.insert(self._rows, positions, rows[order])
        # Use the system memory pool because Arrow's default allocator would retain the replaced arrays' memory.
        self._words = pa.concat_arrays([self._words, words], pa.system_memory_pool())
        self.ids = pa.concat_arrays([self.ids, *ids], pa.system_memory_pool())
        return rows

    def limit_memory(self) -> None:
        """Evict the most recently added words, which tend to be rare, until the table fits in `MAX_TABLE_BYTES`."""
        while self._words.nbytes + self.ids.nbytes > MAX_TABLE_BYTES:
            size = len(self._words) * 7 // 8
            self._words, self.ids = self._words[:size], self.ids[:size]
            self._hashes, self._rows = (
                self._hashes[self._rows < size],
                self._rows[self._rows < size],
            )


def _hash_and_sort(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_bytes, offsets = from_binary_array(words, np.uint8)
    _, positions = enumerate_runs(np.diff(offsets))
    hashes = np.add.reduceat(
        word_bytes * _BYTE_WEIGHTS[positions % len(_BYTE_WEIGHTS)], offsets[:-1]
    )
    order = np.argsort(hashes)
    return order, hashes[order]


class Encoder:
    """Encodes texts with a `tokenizers` definition, without added special tokens, truncation or padding.

    A tokenizer that drops whitespace encodes words independently, so each distinct word is encoded once and
    cached, which is many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id: int = max(self._tokenizer.get_vocab().values())
        self._mark = self._ids(WORD_MARKER)
        self.by_word = len(self._mark) == 1 and self._drops_whitespace()
        self._known = WordTable()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with `end_id` after each text, and the text offsets into it."""
        if self.by_word:
            words = WordBatch.of(texts)
            distinct, indices = words.vocabulary()
            ids, word_offsets = from_binary_array(
                self._encode_words(distinct.cast(pa.string())).take(indices),
                TOKEN_ID_DTYPE,
            )
            offsets = word_offsets[words.bounds]
        else:
            ids, offsets = from_binary_array(
                self._encode_whole(to_object_array(texts)), TOKEN_ID_DTYPE
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        rows = self._known.find(words)
        uncached_words = words.filter(rows < 0)
        encoded = [
            self._encode_each(batch)
            for batch in batched(to_object_array(uncached_words), WORDS_PER_CALL)
        ]
        rows[rows < 0] = self._known.add(uncached_words, encoded)
        ids = self._known.ids.take(rows)
        self._known.limit_memory()
        return ids

    def _encode_each(self, words: Sequence[str]) -> pa.Array:
        """Encode marker-delimited words in a single tokenizer call, at half the cost of one call per word."""
        ids = np.array(self._ids(f" {WORD_MARKER} ".join([*words, ""])), TOKEN_ID_DTYPE)
        marker_idx = np.flatnonzero(ids == self._mark[0])
        if len(marker_idx) != len(words):
            return self._encode_whole(words)
        return to_binary_array(
            np.delete(ids, marker_idx),
            np.append(0, marker_idx - np.arange(len(marker_idx))),
        )

    def _encode_whole(self, texts: Sequence[str]) -> pa.Array:
        return pa.array(
            [np.array(self._ids(text), TOKEN_ID_DTYPE).tobytes() for text in texts],
            pa.binary(),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _drops_whitespace(self) -> bool:
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        words = [
            "of",
            "the",
            "It",
            "'s",
            "12",
            "3",
            "--",
            "!",
            "é",
            "\N{COMBINING ACUTE ACCENT}",
        ]
        expected_ids = [token_id for word in words for token_id in self._ids(word)]
        texts = [
            separator.join(["", *words, ""]) for separator in (*WHITESPACE, WHITESPACE)
        ]
        return set(added_chars).isdisjoint(WHITESPACE) and all(
            self._ids(text) == expected_ids for text in texts
        )


@cache
def encoder_for(definition: bytes) -> Encoder:
    """Return a per-process encoder so that its word cache is reused across tasks."""
    return Encoder(definition)
