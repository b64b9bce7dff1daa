"""Compare Spark results with reference rows as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

LANDING_LOGS = ("movie_lines", "rating_lines", "rating_alt_lines", "genre_requests")


def duckdb_rows(log_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in LANDING_LOGS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{log_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected) -> None:
    a, e = as_multiset(actual), as_multiset(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
