from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np

from cardmart.llm import packing
from cardmart.llm.packing import (
    SequencePacker,
    DocumentPiece,
    assemble_sequences,
    pack_documents,
)
from cardmart.llm.queries import (
    END_ID,
    TRAINING_TOKENIZER,
    sequence_packing,
    get_tokenizer_path,
)
from tests.llm.corpora import make_corpus, generate_text
from tests.support import assert_same_rows


def validate_and_get_sequence_sizes(
    pieces: list[dict], tokens_by_doc: dict[int, list[int]]
) -> list[int]:
    """Assert that pieces cover all documents and sequences without gaps or overlaps; return sorted sequence sizes."""
    doc_offsets, sequence_sizes = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(ids),
        ) and piece["length"] > 0
        expected_bytes = np.array(
            ids[piece["start"] : piece["start"] + piece["length"]], "<u4"
        ).tobytes()
        assert (
            piece["ids"] == expected_bytes
            if "ids" in piece
            else piece["ids_crc32"] == zlib.crc32(expected_bytes)
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_sizes[piece["sequence_id"]]
        sequence_sizes[piece["sequence_id"]] += piece["length"]
    return sorted(sequence_sizes.values())


def make_document_piece(n_tokens: int) -> DocumentPiece:
    return DocumentPiece(0, n_tokens, 0, bytes(4 * n_tokens))


def test_sample_has_at_most_one_partial_sequence(
    spark, sample_dir, sample_texts, token_ids
):
    pieces = sequence_packing(spark, sample_dir).toArrow().to_pylist()
    smallest_size, *other_sizes = validate_and_get_sequence_sizes(
        pieces, {doc_id: token_ids(text) for doc_id, text in sample_texts.items()}
    )
    assert smallest_size <= 2048 and set(other_sizes) == {2048}


def test_handles_edge_cases(odd, token_ids, small_batches):
    pieces_df = pack_documents(
        odd.docs,
        get_tokenizer_path(TRAINING_TOKENIZER),
        END_ID,
        500,
        stream_bytes=100_000,
    )
    sizes = validate_and_get_sequence_sizes(
        pieces_df.toArrow().to_pylist(),
        {doc_id: token_ids(text) for doc_id, text in odd.texts.items()},
    )
    assert max(sizes, default=0) <= 500 and set(sizes[3:]) <= {500}


def test_sequences_are_independent_of_input_partitioning(spark, token_ids):
    docs_df, texts = make_corpus(
        spark, [(doc_id, generate_text(doc_id, doc_id % 23)) for doc_id in range(200)]
    )
    single_partition_df, multi_partition_df = (
        pack_documents(
            docs_df.repartition(n_partitions),
            get_tokenizer_path(TRAINING_TOKENIZER),
            END_ID,
            64,
            stream_bytes=4000,
        )
        for n_partitions in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    sequences = assemble_sequences(single_partition_df, 64, pad_id=99_999).collect()
    ids = np.array([np.frombuffer(sequence.ids, "<u4") for sequence in sequences])
    assert ids.shape[1] == 64 and (ids != 99_999).sum(axis=1).tolist() == [
        sum(row.lengths) for row in sequences
    ]
    assert Counter(ids[ids != 99_999].tolist()) == Counter(
        token_id for text in texts.values() for token_id in token_ids(text)
    )


def test_each_placement_minimizes_sum_of_squares():
    rng, packer = random.Random(0), SequencePacker(20)

    def compute_placement_cost(fill_level: int, size: int) -> int:
        counts = packer.levels.copy()
        counts[fill_level] -= 1
        counts[fill_level + size] += 1
        return (counts[1:20] ** 2).sum()

    for size in rng.choices([3, 4, 7, 11, 12, 19, 20], k=1000):
        min_cost = min(
            compute_placement_cost(fill_level, size)
            for fill_level in range(21 - size)
            if fill_level == 0 or packer.levels[fill_level]
        )
        list(packer.add(make_document_piece(size)))
        assert (packer.levels**2).sum() == min_cost


def test_fills_most_sequences_without_splitting_documents():
    rng = random.Random(0)
    packer = SequencePacker(100)
    full_sequences = [
        sequence
        for _ in range(10_000)
        for sequence in packer.add(make_document_piece(rng.randint(1, 70)))
    ]
    assert packer.levels.sum() < len(full_sequences) / 50
    assert all(
        piece.length == piece.doc_tokens
        for sequence in full_sequences
        for piece in sequence
    )


def test_open_sequences_are_bounded_when_no_documents_fit_together(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_TOKENS", 5000)
    packer = SequencePacker(100)
    sequences = [
        sequence
        for _ in range(1000)
        for sequence in packer.add(make_document_piece(51))
    ]
    assert packer.levels.sum() <= 50
    sequences += packer.close()
    assert (
        sum(piece.length for sequence in sequences for piece in sequence) == 51_000
        and len(sequences) <= 530
    )
