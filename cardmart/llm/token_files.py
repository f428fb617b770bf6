"""Read and write a corpus as compressed shards of token ids, in ascending `doc_id` order.

    <path>/shards/<first doc_id>-<attempt>.tok     see `shards.py`
    <path>/manifest/                               Parquet: file, first_doc_id, n_tokens

Tasks write shards directly to the shared file system, using unique file names per attempt. Spark commits the
manifest, which lists only files from successful attempts, so orphan files from a lost executor are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardmart.llm.batches import (
    Batches,
    chunk_runs,
    ship_package,
    map_batch_iterator,
    to_binary_array,
)
from cardmart.llm.corpus import prepare_texts
from cardmart.llm.shards import ShardLayout, ShardReader, ShardWriter
from cardmart.llm.vocabulary import (
    VocabularyBroadcast,
    encoder_for,
    broadcast_vocabulary,
)
from cardmart.operators.slices import apply_sliced_windows, sum_preceding
from cardmart.sources.files import Files, escape_glob

MANIFEST_SCHEMA = "file string, first_doc_id long, n_tokens long"
TOKENS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    chunk_tokens: int = 1 << 16,
    plane_bits: int = 8,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids under `path`, which must not exist yet.

    `plane_bits` is 8 for byte planes or 1 for bit planes. A shard is closed once it reaches `shard_tokens` ids.
    Null or empty texts produce only `end_id`. Rows with a null id are dropped, document ids are deduplicated,
    and other columns are ignored. Empty input produces an empty manifest.
    """
    if plane_bits not in (1, 8):
        raise ValueError("a plane holds 1 or 8 bits of each id")
    files = Files(docs.sparkSession)
    if files.exists(path):
        raise FileExistsError(path)
    tokenizer = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    id_bits = max(encoder_for(tokenizer.value).highest_id, end_id).bit_length()
    layout = ShardLayout(chunk_tokens, -(-id_bits // 8), plane_bits)
    write_partition = partial(
        _write_shards,
        files.qualified(f"{path}/shards"),
        tokenizer,
        end_id,
        layout,
        shard_tokens,
    )
    sorted_docs = (
        prepare_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    map_batch_iterator(sorted_docs, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest under `path` and add `start`, the total number of tokens in the preceding shards."""
    shards = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(escape_glob(f"{path}/manifest"))
        .withColumn("corpus", lit(path))
    )
    return apply_sliced_windows(
        shards, ["corpus"], ["first_doc_id"], start=sum_preceding("n_tokens")
    ).drop("corpus")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `start` offset in the corpus, `n_tokens` and `ids` (packed little-endian uint32)."""
    ship_package(spark)
    read_partition = partial(_read_shards, Files(spark).qualified(f"{path}/shards"))
    shards = read_manifest(spark, path).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shards(
    folder: str,
    tokenizer: VocabularyBroadcast,
    end_id: int,
    layout: ShardLayout,
    shard_tokens: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_file_system(folder)
    batches = iter(batches)
    for first_batch in batches:
        first_doc_id = first_batch["doc_id"][0].as_py()
        file_name = f"{first_doc_id:019d}-{uuid4().hex}.tok"
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{file_name}") as file:
            writer = ShardWriter(file, layout)
            for batch in chain([first_batch], batches):
                writer.add(
                    batch["doc_id"].to_numpy(),
                    *encoder_for(tokenizer.value).encode(batch["text"], end_id),
                )
                if writer.n_tokens >= shard_tokens:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": [first_doc_id],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read_shards(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['file']}") as file:
            reader = ShardReader(file)
            for start_doc, end_doc in chunk_runs(reader.bounds, TOKENS_PER_READ):
                offsets = reader.bounds[start_doc : end_doc + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start_doc:end_doc],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), rest
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
