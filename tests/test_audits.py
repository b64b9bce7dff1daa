"""File audits on hand-worked deliveries, and the report's history against the report itself."""

from __future__ import annotations
from cinelake.sources.layouts import RATINGS
from cinelake.sources.parse import parse_lines


def store(frame, folder, name: str) -> None:
    frame.write.parquet(f"{folder}/{name}.parquet")


def test_a_line_terminator_is_no_digit(spark):
    lines = spark.createDataFrame([("12\r,5,4\r,7\n",)], "line string")
    assert tuple(parse_lines(lines, RATINGS, keep=()).first()) == (None, 5, None, None)
