"""Cleaning and normalization of free text and codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    create_map,
    expr,
    length,
    lit,
    lpad,
    substring,
    try_element_at,
    upper,
    when,
)

# Null placeholders written by spreadsheets and export tools. Only exact matches count.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All Unicode whitespace characters; U+3000, the ideographic space, has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def null_if_missing(col_name: str) -> Column:
    """Replace missing-value markers in the given string column with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"IF(`{col_name}` IN ({markers}), NULL, `{col_name}`)")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs and non-breaking spaces that `trim` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def normalize(text: Column) -> Column:
    """Strip and uppercase the text, preserving accents, question marks and inner spaces."""
    return upper(strip(text))


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike `lpad`, this never truncates the code and keeps a leading sign in front."""
    sign = substring(code, 1, 1)
    return (
        when(length(code) >= width, code)
        .when(
            sign.isin("+", "-"),
            concat(sign, lpad(substring(code, 2, width), width - 1, "0")),
        )
        .otherwise(lpad(code, width, "0"))
    )


def canonical(text: Column, spellings: Mapping[str, str]) -> Column:
    """Map the normalized text to its canonical category in `spellings`, or to null if there is no match."""
    category_map = create_map(
        *[lit(value) for pair in spellings.items() for value in pair]
    )
    return try_element_at(category_map, normalize(text))
