"""Keep each user's latest rating of each film.

The winner of a key is the row with the greatest ``rated_at``; among equal
times the row from the later-landing file (``file_modified``, then
``file_name``), then the greater ``line_no``. That order is total, so the
winner does not depend on how rows are batched: merging file by file, in one
go, or merging a file twice all give the same table. ``max_by`` is a
declarative aggregate, so Spark combines it on the map side and a key with
very many rows never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

KEY = ("user_id", "movie_id")
ORDER = ("rated_at", "file_modified", "file_name", "line_no")
PAYLOAD = ("rating", "rated_at", "file_modified", "file_name", "line_no")


def mergeable(rows: DataFrame) -> DataFrame:
    """Rows that can be merged: user, film and time all present."""
    return rows.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull()
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per ``(user_id, movie_id)``: the latest by rating time, then landing order."""
    winner = F.max_by(F.struct(*PAYLOAD), F.struct(*ORDER)).alias("w")
    return rows.groupBy(*KEY).agg(winner).select(*KEY, *[F.col(f"w.{c}").alias(c) for c in PAYLOAD])
