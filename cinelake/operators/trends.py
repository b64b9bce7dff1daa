"""Ratings under the film text that was in force when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinelake.functions.times import utc_time
from cinelake.operators.genres import film_genres
from cinelake.operators.spread import ROWS_PER_PART, spread_join


def rated_films(ratings: DataFrame, versions: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Each rating with ``title`` and ``genres`` of its film as they were at ``rated_at`` (epoch seconds).

    ``versions`` has ``movie_id, valid_from, title, genres``; a version holds until the next one. A rating from
    before the first version goes with that one, a rating of an unknown film is left out. A film has a version
    per delivery at most, so all of them fit in a row; a film with very many ratings is dealt to several tasks.
    """
    texts = versions.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("valid_from", "title", "genres"))).alias("_texts"))
    rated = spread_join(ratings, texts, ["movie_id"], rows_per_part).withColumn("_at", utc_time("rated_at"))
    known = F.filter("_texts", lambda text: text["valid_from"] <= F.col("_at"))
    text = F.get("_texts", F.greatest(F.size(known) - 1, F.lit(0)))
    return rated.withColumn("_text", text).select(*ratings.columns, "_text.title", "_text.genres")


def genre_trends(ratings: DataFrame, versions: DataFrame) -> DataFrame:
    """``genre, year, films, users, ratings, avrating`` of all ratings, each under the genres its film had then.

    ``year`` is that of ``rated_at`` in UTC. A rating counts in full under each genre, so later
    corrections move no earlier rating.
    """
    rows = film_genres(rated_films(ratings, versions)).withColumn("year", F.year(utc_time("rated_at")))
    return rows.groupBy("genre", "year").agg(
        F.count_distinct("movie_id").alias("films"), F.count_distinct("user_id").alias("users"),
        F.count("*").alias("ratings"), F.avg("rating").alias("avrating"),
    )
