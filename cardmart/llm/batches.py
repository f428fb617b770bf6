"""Helpers for running vectorized Python over text in size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.files import Files
from cardmart.sources.scratch import new_application_scratch_path

# Soft limit on bytes of text per batch; a batch may exceed it by at most one document.
BATCH_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]


class WordBatch(NamedTuple):
    """A flat array of words from multiple texts. The words of text `i` are `values[bounds[i] : bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize the texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        return cls(
            tokens.filter(is_word),
            sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    bulk: str = "text",
) -> DataFrame:
    """Apply `func` to each Arrow record batch. Batches are sized by the byte length of the column named by `bulk`."""
    return map_batch_iterator(rows, lambda batches: map(func, batches), schema, bulk)


def map_batch_iterator(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str, bulk: str = "text"
) -> DataFrame:
    """Like `map_batches`, but `func` receives an iterator over all batches in a partition."""
    ship_package(rows.sparkSession)
    batch_bytes = BATCH_BYTES
    return rows.mapInArrow(
        lambda batches: func(_slice_batches(batches, bulk, batch_bytes)), schema
    )


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip the library and distribute it to the executors, so it does not need to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{new_application_scratch_path(spark, package_dir.name)}.zip"
    Files(spark).write(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to their start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the sizes of consecutive runs."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def chunk_runs(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group the runs at `offsets` into consecutive index ranges, each with at most `size` elements plus one run."""
    _, chunk_starts = np.unique(offsets[:-1] // size, return_index=True)
    return pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy object array. Several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose row `i` holds the bytes of `values[offsets[i] : offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    array: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array into flat values and row offsets. The inverse of `to_binary_array`."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _slice_batches(
    batches: Batches, bulk: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_runs(
            sizes_to_offsets(pc.binary_length(batch[bulk]).to_numpy()), batch_bytes
        ):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise hold on to their peak memory while idle.
    pa.default_memory_pool().release_unused()
