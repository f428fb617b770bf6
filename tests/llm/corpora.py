"""Small test corpora. All texts, including any credentials in them, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardmart.plain_sql import build_sql_query

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count row name hash content position start end spans ids group stream keep kept chosen_id fields".split()


class Corpus(NamedTuple):
    """A documents DataFrame and the text that operators are expected to process for each doc_id."""

    docs: DataFrame
    texts: dict[int, str]


def generate_text(
    seed: int, n_words: int, vocabulary: int = 5000, words_per_line: int = 12
) -> str:
    rng = random.Random(seed)
    separators = [
        "\n" if position % words_per_line == 0 else " "
        for position in range(1, n_words + 1)
    ]
    return "".join(
        f"w{rng.randrange(vocabulary)}{separator}" for separator in separators
    ).strip()


UNUSUAL_CHARACTERS = (
    "İstanbul ΟΔΟΣ Straße ÉCOLE e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a 漢字かな 🙂👍🏽 \0 \x1c\x85 "
    "a\N{NO-BREAK SPACE}b\N{LINE SEPARATOR}c\N{IDEOGRAPHIC SPACE}d ▁ \N{REPLACEMENT CHARACTER} ﬁ \N{KELVIN SIGN}"
)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "  Two\twords \n"),
    (6, UNUSUAL_CHARACTERS),
    (7, "it's <|endoftext|>x<|startoftext|> <s> </s> <unk> <0x41> we'LL 12345"),
    (8, generate_text(1, 60)),
    (8, generate_text(1, 60)),
    (9, generate_text(1, 60)),
    (10, generate_text(1, 60).replace(" ", "  ").replace("\n", "\r\n\r\n")),
    (11, "the lesser text of this id"),
    (11, None),
    (11, "the true text of this id"),
    (12, generate_text(2, 40_000)),
    (13, "a" * 9000 + " " * 3000 + "ha " * 500),
    (None, generate_text(3, 30)),
    (-(2**63), generate_text(4, 45)),
    (2**63 - 1, generate_text(4, 45) + '\ntoken = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"'),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> Corpus:
    """Build a multi-partition corpus with null metadata and column names that conflict with the operators' own."""
    rows = list(rows)
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    extra_columns = {
        name: lit("clash") for name in CONFLICTING_COLUMNS
    } | dict.fromkeys(["lang", "source"], lit(None).cast("string"))
    texts = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    return Corpus(
        spark.createDataFrame(pa.table(columns))
        .repartition(3, "text")
        .withColumns(extra_columns),
        texts,
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by doc_id, asserting that doc_id is unique."""
    rows = df.toArrow().to_pylist()
    values_by_id = {
        row["doc_id"]: (
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def split_words(text: str) -> list[str]:
    return [word.decode() for word in text.encode().split()]


def positions_to_spans(positions: set[int]) -> list[dict[str, int]]:
    """Merge consecutive positions into maximal half-open [start, end) spans."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the package's reference SQL queries in DuckDB and return the result."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    return connection.sql(build_sql_query(query_name)).to_arrow_table()
