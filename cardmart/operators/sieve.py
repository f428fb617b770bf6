"""Bloom filter pre-filtering to reduce the shuffle in joins where few rows can match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

from cardmart.sources.scratch import materialize

# Each key sets three bits of one 64-bit word. Four keys per word gives a false positive rate of about 1%.
BLOOM_KEYS_PER_WORD = 4
# Caps the broadcast size. Beyond it, more keys mean more false positives for the join to discard.
MAX_WORDS = 1 << 20


class BloomFilter:
    """A Bloom filter over a table's keys. False positives are possible, but false negatives are not.

    It only determines which rows need to be joined and never affects results. The key columns of the filtered
    rows must have the same types as the table's.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        key_hash = f"xxhash64({', '.join(keys)})"
        num_words = min(table.count() // BLOOM_KEYS_PER_WORD + 1, MAX_WORDS)
        self._word = expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
        self._mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
                for offset in (0, 6, 12)
            )
        )
        self._bits = materialize(
            table.groupBy(self._word.alias("_word")).agg(
                bit_or(self._mask).alias("_bits")
            )
        )

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` that is true if the filter might contain the row's key."""
        joined = rows.join(broadcast(self._bits), self._word == col("_word"), "left")
        might_contain = coalesce("_bits", lit(0)).bitwiseAND(self._mask) == self._mask
        return joined.select(*rows.columns, might_contain.alias(name))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches."""
        flagged = self.marked(rows, "_passes")
        return flagged.where("_passes").drop("_passes"), flagged.where(
            "NOT _passes"
        ).drop("_passes")
