"""Binary shard format for the token ids of consecutive documents.

    planes of chunk 0 | planes of chunk 1 | ... | chunk index | document ids | document bounds | trailer

A chunk holds a fixed number of ids; only the last may be shorter. It is transposed into byte or bit planes, and
each plane is stored as one zstandard frame. High-order planes have low entropy and compress well.
The chunk index stores the offset of every frame, so any range of ids can be read without touching other chunks.
All integers are little-endian, and the three tables have 64-bit entries.
"""

from __future__ import annotations

import struct
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import zstandard

from cardmart.llm.batches import sizes_to_offsets
from cardmart.llm.vocabulary import TOKEN_ID_DTYPE

MAGIC = b"TOKPLN01"
TABLE_ENTRY_DTYPE = np.dtype("<i8")
# Index offset, frame count, document count, the three ShardLayout fields, and the magic bytes.
TRAILER = struct.Struct("<qqqIBB8s")


class ShardLayout(NamedTuple):
    chunk_tokens: int
    id_bytes: int
    plane_bits: int

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, token_ids: np.ndarray) -> np.ndarray:
        planes = (
            token_ids.view(np.uint8)
            .reshape(len(token_ids), TOKEN_ID_DTYPE.itemsize)
            .T[: self.id_bytes]
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return planes

    def from_planes(self, planes: np.ndarray) -> np.ndarray:
        """Invert `to_planes`. Decoding the bit planes of a partial chunk may add trailing zero padding."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1)[:, : self.chunk_tokens],
                axis=0,
                bitorder="little",
            )
        token_ids = np.zeros(planes.shape[1], TOKEN_ID_DTYPE)
        for byte_index, plane in enumerate(planes):
            token_ids.view(np.uint8)[byte_index :: TOKEN_ID_DTYPE.itemsize] = plane
        return token_ids


class ShardWriter:
    """Appends documents to a shard, buffering less than one chunk of token ids."""

    def __init__(self, file: BinaryIO, layout: ShardLayout) -> None:
        self.n_tokens = 0
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.zeros(0, TOKEN_ID_DTYPE)
        self._frame_sizes: list[int] = []
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        self.n_tokens += len(token_ids)
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(bounds))
        chunk_size = self._layout.chunk_tokens
        token_ids = np.concatenate([self._waiting, token_ids])
        *chunks, self._waiting = np.split(
            token_ids, range(chunk_size, len(token_ids) + 1, chunk_size)
        )
        for chunk in chunks:
            self._write_chunk(chunk)

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk(self._waiting)
        offsets = sizes_to_offsets(self._frame_sizes)
        doc_ids = np.concatenate(self._doc_ids)
        for table in (
            offsets,
            doc_ids,
            sizes_to_offsets(np.concatenate(self._lengths)),
        ):
            self._file.write(table.astype(TABLE_ENTRY_DTYPE).tobytes())
        self._file.write(
            TRAILER.pack(
                offsets[-1], len(self._frame_sizes), len(doc_ids), *self._layout, MAGIC
            )
        )

    def _write_chunk(self, token_ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(token_ids):
            self._frame_sizes.append(
                self._file.write(self._compressor.compress(plane.tobytes()))
            )


class ShardReader:
    """Random-access shard reader that works without Spark. Document `doc_ids[i]` is `read(bounds[i], bounds[i + 1])`."""

    def __init__(self, file: BinaryIO) -> None:
        file.seek(-TRAILER.size, 2)
        index_offset, n_frames, n_docs, *layout, magic = TRAILER.unpack(
            file.read(TRAILER.size)
        )
        if magic != MAGIC:
            raise ValueError("not a complete token shard")
        file.seek(index_offset)
        tables = np.frombuffer(file.read()[: -TRAILER.size], TABLE_ENTRY_DTYPE)
        self._offsets, self.doc_ids, self.bounds = np.split(
            tables, [n_frames + 1, n_frames + 1 + n_docs]
        )
        self._file = file
        self._layout = ShardLayout(*layout)
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in [`start`, `stop`), with token offsets relative to the start of the shard."""
        if not 0 <= start < stop <= self.bounds[-1]:
            raise IndexError(f"the shard has no ids from {start} to {stop}")
        chunk_size = self._layout.chunk_tokens
        token_ids = np.concatenate(
            [
                self._read_chunk(i)
                for i in range(start // chunk_size, (stop - 1) // chunk_size + 1)
            ]
        )
        return token_ids[start % chunk_size :][: stop - start]

    def _read_chunk(self, chunk_index: int) -> np.ndarray:
        offsets = self._offsets[chunk_index * self._layout.planes :][
            : self._layout.planes + 1
        ].tolist()
        self._file.seek(offsets[0])
        planes = [
            self._decompressor.decompress(self._file.read(end - start))
            for start, end in pairwise(offsets)
        ]
        return self._layout.from_planes(
            np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
        )
