"""Versions of each film as catalogue deliveries and corrections land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

VERSION = ("movie_id", "valid_from", "title", "genres", "file_name", "line_no")


def film_versions(rows: DataFrame) -> DataFrame:
    """One row per version: the columns of :data:`VERSION` and ``valid_to``, NULL for the version in force.

    ``rows`` are film rows with the landing time of their file as ``valid_from``. Of a film's
    rows that landed together the last one counts, by ``file_name``, then ``line_no``. A row
    opens a version if its title or genres differ from the version before, NULL equalling
    NULL. Rows are reduced per landing first, so a film holds one row per delivery at most.
    """
    last = F.max_by(F.struct(*VERSION[2:]), F.struct("file_name", "line_no")).alias("last")
    landed = rows.where("movie_id IS NOT NULL").groupBy("movie_id", "valid_from").agg(last)
    film = Window.partitionBy("movie_id").orderBy("valid_from")
    text = F.struct("last.title", "last.genres")
    opened = landed.withColumn("opens", ~text.eqNullSafe(F.lag(text).over(film))).where("opens")
    return opened.withColumn("valid_to", F.lead("valid_from").over(film)).select("movie_id", "valid_from", "valid_to", "last.*")
