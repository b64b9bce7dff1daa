"""The quoted-CSV dialect against a plain reading of each line, over whole landing logs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cinelake.plans import catalogue
from tests.csv_reference import split_quoted_csv


def _fields(line: str, width: int):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    return (split_quoted_csv(text) + [None] * width)[:width]


def _int(text, bits=32):
    if text is None or not text.lstrip("+-").isdigit() or text.count("+") + text.count("-") > 1:
        return None
    if text[0] in "+-" and not text[1:].isdigit():
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _stars(text):
    import re

    if text is None or not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", text):
        return None
    return float(text)


def _log(data_root, name):
    return pq.read_table(f"{data_root}/odd/{name}.parquet").to_pylist()


@pytest.mark.parametrize("kind", ["movies", "ratings"])
def test_quoted_csv_matches_plain_reading(spark, data_root, kind):
    if kind == "movies":
        expected = []
        for row in _log(data_root, "movie_lines"):
            f = _fields(row["line"], 3) if row["line_no"] > 1 else None
            if f is not None:
                expected.append((row["file_name"], row["line_no"], _int(f[0]), f[1], f[2]))
        df = catalogue.parse_movie_lines_rfc4180(spark, f"{data_root}/odd")
    else:
        expected = []
        for row in _log(data_root, "rating_lines"):
            f = _fields(row["line"], 4) if row["line_no"] > 1 else None
            if f is not None:
                expected.append((row["file_name"], row["line_no"], _int(f[0]), _int(f[1]),
                                 _stars(f[2]), _int(f[3], 64)))
        df = catalogue.parse_rating_lines_rfc4180(spark, f"{data_root}/odd")
    assert sorted(tuple(r) for r in df.collect()) == sorted(expected, key=lambda t: (t[0], t[1]))
