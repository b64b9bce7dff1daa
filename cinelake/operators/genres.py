"""Genre membership: the catalogue's genres as rows instead of a pipe-separated list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinelake.functions.text import WHITESPACE
from cinelake.operators.genre import average_by_title, mean_stars

# Genre list entry that means the film has no genre.
NO_GENRES = "(no genres listed)"


def film_genres(films: DataFrame) -> DataFrame:
    """Film rows with a ``genre`` column, one row per genre of the row.

    Genres are the ``|``-separated pieces of ``genres`` stripped of whitespace,
    case kept; empty pieces and ``(no genres listed)`` are not genres. A row
    belongs to each of its genres once.
    """
    pieces = F.array_distinct(
        F.transform(F.split("genres", r"\|", -1), lambda g: F.btrim(g, F.lit(WHITESPACE)))
    )
    wanted = F.filter(pieces, lambda g: (g != "") & (g != NO_GENRES))
    return films.withColumn("genre", F.explode(wanted))


def all_genre_reports(films: DataFrame, totals: DataFrame) -> DataFrame:
    """``genre, title, year, avrating``: the genre report of every genre in one job."""
    return average_by_title(film_genres(films), totals, by=("genre",))


def genre_rating_summary(films: DataFrame, totals: DataFrame) -> DataFrame:
    """Per genre: distinct films, rating pairs and mean stars (NULL without stars).

    Film rows are first counted per (genre, film), combined on the map side,
    so repeated lines cost one row each; film rows without an id keep their
    genre with no film and no pairs.
    """
    copies = film_genres(films).groupBy("genre", "movie_id").agg(F.count(F.lit(1)).alias("copies"))
    per_film = copies.join(totals, "movie_id", "left").select(
        "genre",
        "movie_id",
        (F.coalesce("pairs", F.lit(0)) * F.col("copies")).alias("pairs"),
        (F.col("stars") * F.col("copies")).alias("stars"),
        (F.coalesce("rated", F.lit(0)) * F.col("copies")).alias("rated"),
    )
    return per_film.groupBy("genre").agg(
        F.count("movie_id").alias("films"),
        F.sum("pairs").cast("bigint").alias("ratings"),
        mean_stars().alias("avrating"),
    )
