"""Shuffle large numbers of small records as compressed batches (parcels) instead of one Spark row per record.

A record is a row of a numpy structured array whose `address` field identifies its destination group. Batching
only pays off when each parcel holds many records, so a sender emits at most `MAX_FAN_OUT` parcels. With more
groups than that, records are shuffled in several hops, each partitioning on one digit of the address.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

SCHEMA = "group long, parcel binary"
MAX_FAN_OUT = 4096


@dataclass(frozen=True)
class ShuffleRoute:
    """A plan for shuffling records of one `dtype` into `fan_out ** hops` groups."""

    dtype: np.dtype
    fan_out: int
    hops: int

    @classmethod
    def to(cls, min_groups: int, dtype: np.dtype) -> ShuffleRoute:
        """Return the route with the fewest hops that covers at least `min_groups` groups."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= min_groups)
        return cls(dtype, math.ceil(min_groups ** (1 / hops)), hops)

    @property
    def groups(self) -> int:
        return self.fan_out**self.hops

    def send(self, records: np.ndarray, origin: int, hop: int = 0) -> pa.RecordBatch:
        """Partition the `records` of group `origin` for one hop, and compress each partition into a parcel."""
        stride = self.fan_out**hop
        digits = (records["address"] // stride % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        sizes = np.bincount(digits)
        used_digits = np.flatnonzero(sizes)
        partitions = np.split(order, np.cumsum(sizes[used_digits]))[:-1]
        compressor = zstandard.ZstdCompressor(level=1)
        parcels = pa.array(
            [
                _compress_records(records.take(indices), compressor)
                for indices in partitions
            ],
            pa.binary(),
        )
        return pa.record_batch(
            {
                "group": origin
                + (used_digits - origin // stride % self.fan_out) * stride,
                "parcel": parcels,
            }
        )

    def receive(self, parcels: pa.Table) -> np.ndarray:
        """Decompress all of a group's parcels into a single array of records."""
        decompressor = zstandard.ZstdDecompressor()
        frames = [parcel.as_buffer() for parcel in parcels["parcel"]]
        sizes = [
            zstandard.frame_content_size(frame) // self.dtype.itemsize
            for frame in frames
        ]
        records = np.empty((sum(sizes), self.dtype.itemsize), np.uint8)
        for frame, chunk in zip(frames, np.split(records, np.cumsum(sizes, dtype=int))):
            chunk[:] = (
                np.frombuffer(decompressor.decompress(frame), np.uint8)
                .reshape(self.dtype.itemsize, -1)
                .T
            )
        return records.view(self.dtype).ravel()

    def deliver(
        self,
        parcels: DataFrame,
        combiner: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> GroupedData:
        """Shuffle `parcels` to their destination groups, applying `combiner` to each intermediate group's records."""

        def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: pa.table(
                self.send(combiner(self.receive(group)), group["group"][0].as_py(), hop)
            )

        for hop in range(1, self.hops):
            parcels = parcels.groupBy("group").applyInArrow(make_forwarder(hop), SCHEMA)
        return parcels.groupBy("group")


def _compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress records into one zstd frame with a block per byte plane, since bytes at the same offset are similar."""
    stream = compressor.compressobj(records.nbytes)
    blocks = []
    for plane in np.ascontiguousarray(
        records.view(np.uint8).reshape(len(records), -1).T
    ):
        blocks += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*blocks, stream.flush()])
