"""Typing of single fields and whole lines in both dialects."""

from __future__ import annotations

import datetime

import pytest

from cinelake.functions.text import HIVE, RFC4180
from cinelake.sources import layouts as L
from cinelake.sources.parse import parse_lines
from tests.csv_reference import split_quoted_csv
from tests.lines import lines_frame

INT_CASES = [
    ("4.0", 4), ("4.", 4), ("3.5", 3), ("3.6666666666666665", 3), ("0.5", 0), (".5", 0),
    ("-1.5", -1), ("+2", 2), ("007", 7), ("-.5", 0), ("2147483647", 2147483647),
    ("1e2", None), ("1.5E2", None), (" 3", None), ("3 ", None), ("abc", None), ("", None),
    ("1.2.3", None), ("2147483648", None), ("\\N", None), ("NaN", None), ('"3"', None), (".", None), ("+", None),
]


def _one_column(spark, texts, layout, dialect=HIVE):
    body = "\n".join(texts)
    df = parse_lines(lines_frame(spark, {"f.csv": body}), layout, dialect)
    return [r[2] for r in df.orderBy("line_no").collect()]


def test_whole_number_rule(spark):
    layout = L.Layout("t", (("v", "int"),))
    assert _one_column(spark, [t for t, _ in INT_CASES], layout) == [v for _, v in INT_CASES]


def test_strings_keep_empty_and_read_marker_as_null(spark):
    df = parse_lines(lines_frame(spark, {"f.csv": "1,,x\n2,\\N\n3"}), L.MOVIES)
    rows = [tuple(r)[2:] for r in df.orderBy("line_no").collect()]
    assert rows == [(1, "", "x"), (2, None, None), (3, None, None)]


def test_quotes_are_ordinary_characters_in_text_tables(spark):
    df = parse_lines(lines_frame(spark, {"f.csv": '2,"Signal, The (2001)",Sci-Fi\r'}), L.MOVIES)
    assert tuple(df.first())[2:] == (2, '"Signal', ' The (2001)"')


def test_varchar_cuts_by_characters(spark):
    df = parse_lines(
        lines_frame(spark, {"f.csv": "1,abcdefgh,Été-long"}), L.MOVIES, varchar={"title": 5, "genres": 3}
    )
    assert tuple(df.first())[2:] == (1, "abcde", "Été")


TS_CASES = [
    ("2000-07-30 18:45:03", datetime.datetime(2000, 7, 30, 18, 45, 3)),
    ("2000-07-30 18:45:03.123", datetime.datetime(2000, 7, 30, 18, 45, 3, 123000)),
    ("2000-07-30 18:45:03.123456", datetime.datetime(2000, 7, 30, 18, 45, 3, 123456)),
    ("964982703", None), ("2000-07-30", None), ("2000-07-30T18:45:03", None),
    ("2019-02-30 10:00:00", None), ("2000-07-30 24:00:00", None), ("yesterday", None), ("", None),
    ("\\N", None), ("2000-07-30 18:45:03.1234567", None),
]


def test_text_timestamps(spark):
    layout = L.Layout("t", (("v", "timestamp"),))
    assert _one_column(spark, [t for t, _ in TS_CASES], layout) == [v for _, v in TS_CASES]


# Quoted CSV lines: separators and doubled quotes inside quotes, empty and
# missing fields, extra fields, and a line with every field quoted.
CSV_LINES = [
    '1,"Signal, The (2001)",Sci-Fi',
    '5,"The ""Big"" Moon (1985)",Sci-Fi',
    '6,,',
    '7,Plain,Drama|Comedy,extra',
    '"8","Quoted","All"',
    '9',
    ' 12,lead,trail ',
    '10,a"b"c,d',
    '\\N,\\N,x',
    '11,"",""',
    '12,"",',
]


def _expected_csv(line):
    fields = (split_quoted_csv(line) + [None] * 3)[:3]
    mid = fields[0]
    movie_id = int(mid) if mid is not None and mid.lstrip("+-").isdigit() else None
    return (movie_id, fields[1], fields[2])


def test_rfc4180_matches_plain_reading(spark):
    df = parse_lines(lines_frame(spark, {"f.csv": "\n".join(CSV_LINES)}), L.MOVIES, RFC4180)
    actual = [tuple(r)[2:] for r in df.orderBy("line_no").collect()]
    assert actual == [_expected_csv(line) for line in CSV_LINES]


@pytest.mark.parametrize(
    "text,value",
    [("4.", 4.0), (".5", 0.5), ("5.5", 5.5), ("3.5", 3.5), ("+2", 2.0), ("1e1", None), ("NaN", None),
     (" 3.5", None), ("3.5 ", None), ("abc", None), ("", None)],
)
def test_rfc4180_decimal_stars(spark, text, value):
    df = parse_lines(lines_frame(spark, {"f.csv": f"1,2,{text},3"}), L.RATINGS_DECIMAL, RFC4180)
    assert df.first()["rating"] == value


def test_rfc4180_skips_blank_lines_hive_keeps_them(spark):
    logs = lines_frame(spark, {"f.csv": "1,a,b\n\n\r\n2,c,d"})
    assert parse_lines(logs, L.MOVIES, RFC4180).count() == 2
    assert parse_lines(logs, L.MOVIES, HIVE).count() == 4
