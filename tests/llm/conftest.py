from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cardmart.llm import batches
from cardmart.llm.queries import END_ID, TRAINING_TOKENIZER, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCS, Corpus, make_corpus


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(params=["awkward", "blank", "empty"])
def odd(request, spark) -> Corpus:
    """Provide the edge-case corpora that every operator must handle."""
    return make_corpus(
        spark,
        {
            "awkward": EDGE_CASE_DOCS,
            "blank": [(1, None), (2, ""), (3, " ")],
            "empty": [],
        }[request.param],
    )


@pytest.fixture
def small_batches(monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 300)


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that calls the tokenizer library directly and appends END_ID."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TRAINING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
