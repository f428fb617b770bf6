from __future__ import annotations

import io
import shutil
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from cardmart.llm.queries import (
    END_ID,
    TRAINING_TOKENIZER,
    token_files,
    get_tokenizer_path,
)
from cardmart.llm.shards import ShardLayout, ShardReader, ShardWriter
from cardmart.llm.token_files import read_manifest, read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_DOCS, collect_by_id, make_corpus, generate_text


def build_expected_token_layout(
    texts: dict[int, str], encode
) -> dict[int, tuple[int, int, bytes]]:
    tokens_by_doc = {
        doc_id: np.array(encode(text), "<u4") for doc_id, text in sorted(texts.items())
    }
    start_offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    return {
        doc_id: (start, len(ids), ids.tobytes())
        for (doc_id, ids), start in zip(tokens_by_doc.items(), start_offsets)
    }


def read_tokens_by_doc_id(spark, path) -> dict[int, tuple[int, int, bytes]]:
    return collect_by_id(read_token_files(spark, str(path)), "start", "n_tokens", "ids")


def make_shard(ids: np.ndarray, layout: ShardLayout) -> io.BytesIO:
    writer = ShardWriter(buffer := io.BytesIO(), layout)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.add(np.array([doc_id]), doc_tokens, np.array([0, len(doc_tokens)]))
    writer.finish()
    return buffer


def test_sample_round_trip_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, token_ids
):
    expected = {
        doc_id: (*span, zlib.crc32(ids))
        for doc_id, (*span, ids) in build_expected_token_layout(
            sample_texts, token_ids
        ).items()
    }
    assert (
        collect_by_id(token_files(spark, sample_dir), "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_handles_edge_cases(spark, odd, token_ids, tmp_path, small_batches):
    path = tmp_path / "a [folder]"
    write_token_files(
        odd.docs,
        str(path),
        get_tokenizer_path(TRAINING_TOKENIZER),
        END_ID,
        chunk_tokens=100,
        plane_bits=1,
    )
    assert read_tokens_by_doc_id(spark, path) == build_expected_token_layout(
        odd.texts, token_ids
    )


def test_multi_shard_output_ignores_orphan_files_and_rejects_overwrite(
    spark, token_ids, tmp_path, small_batches, as_if_large
):
    docs_df, texts = make_corpus(
        spark, [(i * 7 % 101, generate_text(i, 60)) for i in range(101)]
    )
    path = tmp_path / "tokens"
    write_token_files(
        docs_df,
        str(path),
        get_tokenizer_path(TRAINING_TOKENIZER),
        END_ID,
        shard_tokens=500,
    )
    shutil.copy(next(path.glob("shards/*.tok")), path / "shards" / "0-unfinished.tok")
    assert read_manifest(spark, str(path)).count() > 30
    assert read_tokens_by_doc_id(spark, path) == build_expected_token_layout(
        texts, token_ids
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(path), get_tokenizer_path(TRAINING_TOKENIZER), END_ID
        )


def test_supports_whitespace_preserving_tokenizer_and_three_byte_end_id(
    spark, tmp_path
):
    docs_df, texts = make_corpus(spark, EDGE_CASE_DOCS)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    write_token_files(docs_df, str(tmp_path / "tokens"), tokenizer_path, end_id=70_000)
    expected = build_expected_token_layout(
        texts,
        lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000],
    )
    assert read_tokens_by_doc_id(spark, tmp_path / "tokens") == expected


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(("id_bytes", "size"), [(1, 3), (2, 60), (3, 61), (4, 1000)])
def test_shard_supports_random_access_reads(plane_bits, id_bytes, size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 256**id_bytes, size).astype("<u4")
    reader = ShardReader(make_shard(ids, ShardLayout(30, id_bytes, plane_bits)))
    for start, last in [(0, size - 1), *np.sort(rng.integers(0, size, (20, 2)))]:
        assert reader.read(start, last + 1).tolist() == ids[start : last + 1].tolist()
    with pytest.raises(IndexError):
        reader.read(0, size + 1)


def test_constant_byte_planes_compress_to_negligible_size():
    ids = np.random.default_rng(0).integers(0, 256, 50_000).astype("<u4")
    assert len(make_shard(ids, ShardLayout(1 << 14, 4, 8)).getvalue()) < 1.02 * len(ids)


def test_corruption_is_detected_and_isolated_to_its_chunk():
    # Deliberately corrupt the shard by flipping a bit in its first chunk.
    ids = np.random.default_rng(0).integers(0, 50_000, 300).astype("<u4")
    shard_bytes = bytearray(make_shard(ids, ShardLayout(100, 2, 8)).getvalue())
    shard_bytes[40] ^= 1
    reader = ShardReader(io.BytesIO(shard_bytes))
    assert reader.read(100, 300).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(io.BytesIO(shard_bytes[:-1]))
