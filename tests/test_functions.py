"""Test the cleaning rules on individual values. The corrupted strings are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP
from decimal import Decimal as D
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cardmart import columns as c
from cardmart.functions.measures import mean_amount
from cardmart.functions.text import MISSING_MARKERS
from cardmart.periods import Period
from cardmart.plans.cleaning import PARSERS, CLEANERS, clean_values
from cardmart.plans.dimensions import build_calendar_rows, generate_period_days
from tests.support import session_settings, tuples

CLEANING_CASES = {
    c.MEMBER_ID: {
        "\taB\xa0": "aB",
        " ": "",
        " NA": "NA",
        "a b": "a b",
        "\N{EM SPACE}x\r\n": "x",
        None: None,
    },
    c.CITY: {
        " são  paulo ": "SÃO  PAULO",
        "s?o": "S?O",
        "straße": "STRASSE",
        "na": "NA",
    },
    c.COOPERATIVE: {
        "7": "0007",
        "12345": "12345",
        "-5": "-005",
        "+": "+000",
        " 7": "00 7",
        "X1": "00X1",
        None: None,
    },
    c.PAYMENT_MODE: {
        "crédito": "CREDITO",
        " Débito\xa0": "DEBITO",
        "DEBITO": "DEBITO",
        "0": None,
        "Cr?dito": None,
        None: None,
    },
    c.AMOUNT: {
        "1.234,56": D("1234.56"),
        "12.50": D("1250"),
        "-1,005": D("-1.01"),
        "0,004999": 0,
        " +,5\t": D("0.5"),
        "1,5e2": D("150"),
        "9.999.999.999.999,994": D("9999999999999.99"),
        "9.999.999.999.999,995": None,
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e999999999": None,
        "R$ 5,00": None,
        "1,2,3": None,
        "1d": None,
        "Infinity": None,
        "5\xa0": None,
        "-": None,
    },
    c.CARD: {
        "007": 7,
        "3.0": 3,
        "1e3": 1000,
        " -3. ": -3,
        "10e-1": 1,
        "0e99999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1." + "0" * 60: 1,
        "1." + "0" * 60 + "1": None,
        "0." + "9" * 19: None,
        "1e-999999999": None,
        "1.5": None,
        "3,0": None,
        "x": None,
        "\N{ARABIC-INDIC DIGIT THREE}": None,
    },
    c.JOIN_DATE: {
        "1/2/2025": date(2025, 2, 1),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "31/02/2025": None,
        "01/02/2025 10:00:00": None,
        "1/2/25": None,
        "1/2/2025\n": None,
        "1/1/0000": None,
    },
    c.TRANSACTION_TIME: {
        "1/2/2025 3:4:5": datetime(2025, 2, 1, 3, 4, 5),
        "09/03/2025 02:30:00": datetime(2025, 3, 9, 2, 30),
        "01/02/2025 03:04": None,
        "01/02/2025 24:00:00": None,
        "01/02/2025 23:59:60": None,
        "2025-02-01 03:04:05": None,
    },
}


def collect_cleaned_values(spark, column: str, raw_values) -> dict:
    raw_df = spark.createDataFrame(
        pa.table({"text": list(raw_values), column: list(raw_values)})
    ).repartition(2)
    return dict(tuples(clean_values(raw_df)))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column", CLEANING_CASES)
def test_cleaning_rules(spark, daylight_saving, column, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            collect_cleaned_values(spark, column, CLEANING_CASES[column])
            == CLEANING_CASES[column]
        )


def test_missing_markers_are_null_in_every_column(spark):
    raw_df = spark.createDataFrame(
        pa.table(dict.fromkeys(CLEANERS | PARSERS, list(MISSING_MARKERS)))
    )
    assert {value for row in tuples(clean_values(raw_df)) for value in row} == {None}


def test_numeric_parsing_matches_exact_arithmetic(spark):
    rng = random.Random(3)
    fragments = [
        "0",
        "00",
        "1",
        "5",
        "9",
        "99999",
        "1234567",
        ".",
        ",",
        "-",
        "+",
        " ",
        "e1",
        "e-2",
        "E",
    ]
    raw_values = {
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(6000)
    }
    raw_values = [
        text for text in raw_values if not re.search(r"[eE][+.-]*[\d.]{4}", text)
    ]

    def parse_decimal(text: str) -> D | None:
        return (
            D(text)
            if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
            else None
        )

    def parse_integer(text: str) -> int | None:
        value = parse_decimal(text)
        return (
            int(value)
            if value is not None and Fraction(value).is_integer() and abs(value) < 2**63
            else None
        )

    def parse_amount(text: str) -> D | None:
        value = parse_decimal(text.replace(".", "").replace(",", "."))
        in_range = value is not None and abs(value) < D("9999999999999.995")
        return value.quantize(D("0.01"), ROUND_HALF_UP) if in_range else None

    assert collect_cleaned_values(spark, c.CARD, raw_values) == {
        text: parse_integer(text) for text in raw_values
    }
    assert collect_cleaned_values(spark, c.AMOUNT, raw_values) == {
        text: parse_amount(text) for text in raw_values
    }


@pytest.mark.parametrize(
    "volume, count, mean",
    [("100", 20001, "0"), ("10.01", 2, "5.01"), ("-10.01", 2, "-5.01")],
)
def test_mean_amount_rounds_to_cents_without_double_rounding(
    spark, volume, count, mean
):
    result = mean_amount(lit(volume).cast("decimal(25,2)"), col("id"))
    assert tuples(spark.range(count, count + 1).select(result)) == [(D(mean),)]


def test_calendar_uses_iso_week_with_calendar_year(spark):
    rows_by_date = {
        row.dat_completa: row
        for row in build_calendar_rows(
            generate_period_days(spark, Period.year(2025))
        ).collect()
    }
    sunday = rows_by_date[date(2025, 1, 5)]
    monday = rows_by_date[date(2025, 12, 29)]
    assert (sunday.num_dia_semana, sunday.des_dia_semana, sunday.flg_fim_semana) == (
        7,
        "Sunday",
        True,
    )
    assert (monday.num_semana_ano, monday.num_ano, monday.num_semestre) == (1, 2025, 2)


def test_months_before_spans_full_months_and_rejects_zero():
    assert Period.months_before(date(2026, 1, 31)) == Period(
        date(2025, 10, 1), date(2026, 1, 1)
    )
    assert Period.months_before(date(2026, 3, 1), 14).month_count == 14
    with pytest.raises(ValueError):
        Period.months_before(date(2026, 1, 1), 0)
