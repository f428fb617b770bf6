"""Test CSV feed parsing. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import logging
import random

import pytest

from cardmart.sources import csv_records
from cardmart.sources.csv_feeds import open_feed, parse_feed
from cardmart.sources.files import Files
from tests.support import session_settings, tuples

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
}


def read(spark, path, **options) -> tuple[list[tuple], list[str]]:
    parsed_feed = parse_feed(open_feed(spark, str(path), **options), ["a", "b", "c"])
    rejected_lines = sorted(line for _, line in tuples(parsed_feed.set_aside))
    assert len(rejected_lines) == parsed_feed.set_aside_count
    return (
        tuples(parsed_feed.rows.orderBy("id_linha").select("a", "b", "c")),
        rejected_lines,
    )


def test_reads_files_with_different_delimiters_and_column_layouts(
    spark, tmp_path, caplog
):
    (tmp_path / "1 [x]+%.csv").write_bytes(b"\n\na;b;c\r\n1;ca\xe7\xe3o;1,5\r\n")
    (tmp_path / "2.csv").write_bytes(b'"c","extra","a"\n"x,y",z,"say ""hi"""\n')
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b"b\ta\n \t3\n\t\n"))
    (tmp_path / "4.csv").write_bytes(b'\xef\xbb\xbfa|b|c\n4|NA|" NA"')
    (tmp_path / "5.csv").write_bytes(b"a;b;c\n")
    (tmp_path / "6.csv").write_bytes(b"")
    with caplog.at_level(logging.INFO, "cardmart"):
        rows, rejected_lines = read(spark, tmp_path)
    assert rows == [
        ("1", "cação", "1,5"),
        ('say "hi"', None, "x,y"),
        ("3", " ", None),
        (None,) * 3,
        ("4", None, " NA"),
    ]
    assert not rejected_lines
    assert "3.csv.gz: 2 columns, 2 rows, 0 lines set aside" in caplog.text


def test_pads_missing_fields_with_nulls_and_rejects_lines_with_extra_fields(
    spark, tmp_path
):
    (tmp_path / "f.csv").write_text(
        'a;b;c\n1\n\n1;2;3;\n1;2;3;4;5\n1;"2;x";"null"\na;b;c\n#N/A;\\;x\n  \n1;"2;3\n'
    )
    rows, rejected_lines = read(spark, tmp_path / "f.csv")
    assert rows == [
        ("1", None, None),
        ("1", "2;x", None),
        ("a", "b", "c"),
        (None, "\\", "x"),
        ("  ", None, None),
    ]
    assert rejected_lines == ['1;"2;3', "1;2;3;", "1;2;3;4;5"]


def test_delimiter_detection_prefers_semicolon_on_tie(spark, tmp_path):
    (tmp_path / "f.csv").write_text("a;b,c\n1,5;2\n")
    assert read(spark, tmp_path)[0] == [("1,5", None, None)]


def test_preserves_source_order_across_input_splits(spark, tmp_path):
    for name, numbers in (("b.csv", range(3000, 3100)), ("a.csv", range(3000))):
        (tmp_path / name).write_text(
            "a;b\n" + "".join(f"{number};x\n" for number in numbers)
        )
    with session_settings(spark, SMALL_SPLITS_CONF):
        rows, _ = read(spark, tmp_path / "*.csv")
    assert [int(row[0]) for row in rows] == list(range(3100))


def test_parses_multiline_fields_in_utf8(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        'a;b;c\n1;"two\nlines €";3\n\n4\n5;6;7;8\n', encoding="utf-8"
    )
    rows, rejected_lines = read(spark, tmp_path, encoding="UTF-8")
    assert rows == [("1", "two\nlines €", "3"), ("4", None, None)]
    assert rejected_lines == ["5;6;7;8"]


def test_parses_multiline_fields_and_unescaped_quotes_across_input_splits(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.delattr(Files, "first_line")
    rng = random.Random(3)
    fields = [
        '"x\ny"',
        '"\r\n\n1;2;3\n"',
        '""";\n"""',
        '"a;"',
        '12" pizza',
        'b"',
        "plain",
        '"\r"',
        '";""\n"',
    ]
    text = "a;b;c\n" + "".join(
        ";".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n"])
        for _ in range(150)
    )
    (tmp_path / "f.csv").write_bytes(text.encode())
    with session_settings(spark, SMALL_SPLITS_CONF), open(
        tmp_path / "f.csv", newline=""
    ) as file:
        assert read(spark, tmp_path) == (
            list(map(tuple, csv.reader(file, delimiter=";")))[1:],
            [],
        )


def test_rejects_all_lines_after_unclosed_quote(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 2)
    (tmp_path / "f.csv").write_text('a;b;c\n1;2;3\n4;"5\n6;7;8\n9;9;9\n')
    assert read(spark, tmp_path) == ([("1", "2", "3")], ['4;"5\n6;7;8', "9;9;9"])


@pytest.mark.parametrize("name", ["absent.csv", "*.csv", ""])
def test_raises_when_no_files_match(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path / name)
