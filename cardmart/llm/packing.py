"""Pack documents into training sequences with sum-of-squares online bin packing (Csirik et al., JACM 2006).

The packer counts its open sequences by fill level and places each incoming document so as to minimize the sum of
the squared counts. This keeps a few sequences open at every level, so most documents find an exact fit.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from cardmart.llm.batches import (
    Batches,
    to_object_array,
    map_batch_iterator,
    to_binary_array,
)
from cardmart.llm.corpus import estimate_partition_count, prepare_texts
from cardmart.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    VocabularyBroadcast,
    encoder_for,
    broadcast_vocabulary,
)

NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
# Open sequences are compacted and flushed once their combined capacity exceeds this many tokens.
MAX_OPEN_TOKENS = 1 << 24


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, stop: int) -> DocumentPiece:
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : stop * TOKEN_ID_DTYPE.itemsize]
        return DocumentPiece(self.doc_id, self.doc_tokens, self.start + start, ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    stream_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the result into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and the `ids`
    as little-endian unsigned 32-bit integers. Documents are hash-partitioned by id into streams of about
    `stream_bytes` of text, each packed independently, so the result is the same on any cluster. Sequences still
    open at the end of a stream are filled from the emptiest ones. Sequence ids are unique but may have gaps.

    A null or empty text yields only `end_id`, and a text longer than `capacity` is split across sequences. Rows
    with a null id are dropped, duplicate ids are packed once, and other columns are ignored.
    """
    texts = prepare_texts(docs)
    streams = estimate_partition_count(texts, stream_bytes)
    with_stream = texts.withColumn(
        "stream", pmod(xxhash64("doc_id"), lit(streams)).cast("int")
    )
    partitioned = with_stream.repartitionById(streams, "stream").sortWithinPartitions(
        "doc_id"
    )
    pack = partial(
        _pack_stream,
        broadcast_vocabulary(docs.sparkSession, tokenizer_path),
        end_id,
        capacity,
        streams,
    )
    return map_batch_iterator(
        partitioned,
        pack,
        ", ".join([*(f"{name} long" for name in NUMERIC_COLUMNS), "ids binary"]),
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: its `ids` padded to `capacity`, and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    columns = [
        padded.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    ]
    return (
        pieces.groupBy("sequence_id").agg(sorted_pieces).select("sequence_id", *columns)
    )


class SequencePacker:
    """Online bin packer that consumes documents one at a time and yields each sequence as soon as it is full."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int32)
        self._open: dict[int, list[list[DocumentPiece]]] = defaultdict(list)

    def add(self, document: DocumentPiece) -> Iterator[list[DocumentPiece]]:
        for start in range(0, document.length, self.capacity):
            piece = document.part(start, start + self.capacity)
            level = self.best_level(piece.length)
            sequence = self._take(level) if level else []
            sequence.append(piece)
            if level + piece.length == self.capacity:
                yield sequence
            else:
                self._open[level + piece.length].append(sequence)
                self.levels[level + piece.length] += 1
        if self.levels.sum() * self.capacity > MAX_OPEN_TOKENS:
            yield from self.close()

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding `size` tokens minimizes the sum of squares.

        Ties go to the highest level. Level 0 means opening a new sequence.
        """
        source_counts = self.levels[: self.capacity - size + 1]
        target_counts = self.levels[size:]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * target_counts + 1
        # Empty and full sequences don't contribute to the sum of squares.
        source_delta[0] = target_delta[-1] = 0
        return (
            self.capacity - size - int(np.argmin((source_delta + target_delta)[::-1]))
        )

    def close(self) -> Iterator[list[DocumentPiece]]:
        """Flush all open sequences, splitting the emptiest ones to fill the remaining space in the fullest."""
        pending_levels = deque(
            np.repeat(np.arange(self.capacity + 1), self.levels).tolist()
        )
        filler_pieces: list[DocumentPiece] = []
        while pending_levels or filler_pieces:
            level = pending_levels.pop() if pending_levels else 0
            sequence = self._take(level) if level else []
            while (free_space := self.capacity - level) and (
                filler_pieces or pending_levels
            ):
                filler_pieces = filler_pieces or self._take(pending_levels.popleft())
                piece = filler_pieces.pop()
                if piece.length > free_space:
                    filler_pieces.append(piece.part(free_space, piece.length))
                sequence.append(piece.part(0, free_space))
                level += sequence[-1].length
            yield sequence

    def _take(self, level: int) -> list[DocumentPiece]:
        self.levels[level] -= 1
        return self._open[level].pop()


def _pack_stream(
    tokenizer: VocabularyBroadcast,
    end_id: int,
    capacity: int,
    streams: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    packer = SequencePacker(capacity)
    sequence_ids = None
    for batch in batches:
        sequence_ids = sequence_ids or count(batch["stream"][0].as_py(), streams)
        ids, offsets = encoder_for(tokenizer.value).encode(batch["text"], end_id)
        documents = zip(
            batch["doc_id"].to_pylist(),
            np.diff(offsets).tolist(),
            to_object_array(to_binary_array(ids, offsets)),
        )
        full_sequences = [
            sequence
            for doc_id, size, blob in documents
            for sequence in packer.add(DocumentPiece(doc_id, size, 0, blob))
        ]
        yield from _to_piece_batches(full_sequences, sequence_ids)
    yield from _to_piece_batches(list(packer.close()), sequence_ids)


def _to_piece_batches(
    sequences: list[list[DocumentPiece]], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    rows = []
    for sequence in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for piece in sequence:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                    piece.ids,
                )
            )
            offset += piece.length
    if rows:
        yield pa.record_batch(list(zip(*rows)), names=[*NUMERIC_COLUMNS, "ids"])
