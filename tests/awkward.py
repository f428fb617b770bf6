"""A small synthetic dataset covering the edge cases that the table schemas allow.

Values are sampled from short lists, so ties, duplicates and collisions are common. Stored rows violate referential
integrity and length limits, IDs can be negative, and a third of the transactions duplicate a single row. Timestamps
fall on month boundaries and in daylight saving gaps and overlaps. The corrupted strings are intentional.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from cardmart import schema as s
from tests.support import write_dataset

NBSP = "\N{NO-BREAK SPACE}"
DELIVERIES = [date(2025, 11, 3), date(2025, 12, 2), date(2026, 1, 2)]
EDGE_CASE_IDS = ["", "M1", "é", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}", "x" * 70]
STORED_IDS = [f"m{number}" for number in range(24)] + EDGE_CASE_IDS
LATER_IDS = [f"n{number}" for number in range(8)]
STORED_BRANCHES = [
    ("0001", 1),
    ("0001", 2),
    ("0002", 1),
    ("0002", 70000),
    ("-005", 1),
    ("12345", 1),
    ("0009", 9),
]
LATER_BRANCHES = [("0001", 3), ("0003", 1)]
NAMES = [
    "JOÃO DA LUZ",
    "JO?O  DA LUZ ",
    "JOÉO",
    "JOÃO",
    "CONCEIÇÃO",
    "CONCEI??O JO?O",
    "?",
    "Z? Z?",
    "",
    "ANA",
    "é",
]
CITIES = ["SÃO PAULO", "S?O PAULO", "CANOAS", "canoas ", "GRAMADO", "", None, "C" * 120]
AMOUNTS = [
    None,
    "0",
    "-7.35",
    "-100",
    "0.01",
    "9999999999999.99",
    "100",
    "100.01",
    *["5"] * 9,
    "12.34",
]
BOUNDARY_TIMESTAMPS = [
    "2024-12-31 23:59:59.999999",
    "2025-01-01",
    "2025-03-09 02:30",
    "2025-03-09 03:00",
    "2025-06-30 23:59:59",
    "2025-07-01",
    "2025-07-03",
    "2025-09-30 23:59:59",
    "2025-10-01",
    "2025-11-02 01:30",
    "2025-12-30",
    "2025-12-31 23:59:59",
    "2026-01-01",
    "2021-02-28 12:00",
]


def write_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        s.BANDS: [
            (1, "BAIXA"),
            (2, "MÉDIA"),
            (3, "MÉDIA"),
            (70000, "X" * 60),
            (9, "SEM USO"),
        ],
        s.BRANCHES: [
            (code, rng.choice(["COOP A", "COOP Á"]), number, f"AG {number}")
            for code, number in STORED_BRANCHES
        ],
        s.MEMBERS: [
            (
                member_id,
                rng.choice(NAMES),
                rng.choice(
                    [None, date(1900, 1, 1), date(2020, 5, 1), date(2024, 2, 29)]
                ),
                rng.choice([None, 1, 2, 3, 4, 70000]),
            )
            for member_id in STORED_IDS
        ],
        s.TRANSACTIONS: _generate_stored_transactions(rng),
        s.RAW_MEMBERS: [
            (*_generate_raw_member(rng), line, rng.choice(DELIVERIES))
            for line in rng.sample(range(-50, 500), 110)
        ],
        s.RAW_BRANCHES: [
            (*_generate_raw_branch(rng), line, rng.choice(DELIVERIES))
            for line in rng.sample(range(500), 70)
        ],
        s.RAW_TRANSACTIONS: [
            (*_generate_raw_transaction(rng), rng.choice(DELIVERIES))
            for _ in range(400)
        ]
        * 2,
    }
    duplicate_row = (
        "m1",
        "1",
        "1",
        "11",
        "9007199254740993",
        "2/11/2025 1:30:00",
        "5",
        "crédito",
        "canoas",
    )
    tables[s.RAW_TRANSACTIONS] += [
        (*duplicate_row, batch_date) for batch_date in DELIVERIES
    ] * 100 + [(None,) * 9 + (date(2025, 12, 20),)]
    return write_dataset(output_dir, tables, files=3)


def _generate_stored_transactions(rng: random.Random) -> list[tuple]:
    rows = [
        (
            "m1",
            "0001",
            1,
            11,
            2**53 + 1,
            datetime(2025, 11, 2, 1, 30),
            Decimal("5.00"),
            "CREDITO",
            "CANOAS",
        )
    ] * 300
    for _ in range(600):
        member_id = rng.choice(
            STORED_IDS[1:] + ["m1", "m2"] * 8 + LATER_IDS[:2] + ["nobody"]
        )
        uniform_time = datetime(2024, 11, 1) + timedelta(
            seconds=rng.randrange(435 * 86400)
        )
        clustered_time = datetime(2025, 10, 31, 22) + timedelta(
            minutes=5 * rng.randrange(60), seconds=rng.choice([0, 0, 1])
        )
        transaction_time = rng.choice(
            [
                uniform_time,
                uniform_time,
                clustered_time,
                datetime.fromisoformat(rng.choice(BOUNDARY_TIMESTAMPS)),
            ]
        )
        if member_id in ("m22", "m23"):
            transaction_time = datetime(2025, rng.choice([2, 3, 5, 8]), 10)
        amount = rng.choice(AMOUNTS)
        rows.append(
            (
                member_id,
                *rng.choice(STORED_BRANCHES[:-1] * 2 + LATER_BRANCHES),
                rng.choice([11, 12, 13, 2**40]),
                2**53 + rng.randrange(6),
                transaction_time,
                amount and Decimal(amount),
                rng.choice(["CREDITO", "DEBITO"] * 4 + [None, "credito"]),
                rng.choice(CITIES),
            )
        )
    return [
        (transaction_id, *row)
        for transaction_id, row in zip(rng.sample(range(-1000, 5000), len(rows)), rows)
    ]


def _sample_value(rng: random.Random, common_values: list, edge_cases: list):
    return (
        rng.choice(common_values)
        if rng.random() < 0.85
        else rng.choice([*edge_cases, None, "", "NA", " NA", "#N/A"])
    )


def _generate_raw_id(rng: random.Random) -> str | None:
    return _sample_value(
        rng,
        STORED_IDS[:12] + LATER_IDS,
        [f"\tm1{NBSP}", " n1 ", "N1", " ", "x" * 70, "y" * 65],
    )


def _generate_raw_member(rng: random.Random) -> tuple:
    return (
        _generate_raw_id(rng),
        _sample_value(rng, ["ana", " Ana ", "joão"], [" ", "n" * 100, "n" * 101]),
        _sample_value(
            rng,
            ["1/5/2020", "01/05/2020", "29/02/2024"],
            ["29/02/2023", "2020-05-01", "1/5/20", " 1/5/2020"],
        ),
        _sample_value(
            rng,
            ["1", "002", "3.0", "4", "5", "6"],
            ["70000", "32768", "-32768", "1.5", "3,0", "1e1"],
        ),
        _sample_value(rng, ["baixa", "Média ", "alta", None], [" ", "t" * 51]),
    )


def _generate_raw_branch(rng: random.Random) -> tuple:
    return (
        _sample_value(rng, ["1", "0001", "2", "03"], ["-5", "12345", " 1", "+"]),
        _sample_value(rng, ["coop a", "Coop B "], [" ", "c" * 101]),
        _sample_value(rng, ["1", "2.0", " 3"], ["70000", "32767", "x"]),
        _sample_value(rng, ["centro", "norte"], [" ", "c" * 101]),
    )


def _generate_raw_transaction(rng: random.Random) -> tuple:
    timestamps = [
        "9/3/2025 2:30:00",
        "30/09/2025 23:59:59",
        "1/10/2025 00:00:00",
        "15/11/2025 8:5:3",
        "31/12/2025 23:59:59",
    ]
    return (
        _generate_raw_id(rng),
        _sample_value(rng, ["1", "0001", "2", "3"], ["-5", "12345"]),
        _sample_value(rng, ["1", "1", "2", "3.0"], ["70000", "1.5"]),
        _sample_value(
            rng, ["11", "14"], ["2147483647", "2147483648", "-2147483648", "1-7"]
        ),
        _sample_value(
            rng,
            ["9007199254740993", "9007199254740994.0", "77"],
            ["9223372036854775808", "9***1"],
        ),
        _sample_value(
            rng,
            timestamps,
            [
                "20/01/2026 10:00:00",
                "1/1/1970 0:0:0",
                "1/10/2025 24:00:00",
                "1/10/2025 10:00",
            ],
        ),
        _sample_value(
            rng,
            ["5", "1.234,56", "-0,005"],
            ["12.50", "R$ 5,00", "99.999.999.999.999,99", " 1e2 "],
        ),
        _sample_value(rng, ["Crédito", "DEBITO", f"débito{NBSP}"], ["0", "Cr?dito"]),
        _sample_value(
            rng, ["canoas", " São Paulo", "nova"], [" ", "c" * 100, "c" * 101]
        ),
    )
