"""Relational steps of the genre report.

The report pairs every kept film row with every rating row of the same film,
groups the pairs by the quote-free title and averages the stars. Pairing rows
one by one would send every rating of a popular film to one task, so ratings
are first reduced to one row per film (``rating_totals``): the aggregation is
partial on the map side, so even a film holding a third of all ratings costs
one small row per task before the shuffle. Film rows are likewise counted per
(film, title key), so a line delivered many times is one row with a copy count.
The two then join one-to-one, and the totals weighted by the copy count add up
exactly to what pairing the raw rows would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cinelake.functions.titles import clean_title, short_title, title_year

KEY = "title_key"


def films_matching(films: DataFrame, pattern: str) -> DataFrame:
    """Film rows whose ``genres`` holds a match of the regular expression ``pattern``.

    Case-sensitive and unanchored; NULL genres never match. ``pattern`` is
    passed as a value, never pasted into SQL text.
    """
    return films.where(F.col("genres").rlike(pattern))


def rating_totals(ratings: DataFrame, value: str = "rating") -> DataFrame:
    """One row per film: ``movie_id, stars`` (sum), ``rated`` (non-NULL count), ``pairs`` (rows)."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.sum(value).alias("stars"),
            F.count(value).alias("rated"),
            F.count(F.lit(1)).alias("pairs"),
        )
    )


def mean_stars() -> Column:
    """Mean of the non-NULL stars over grouped totals; NULL when there are none."""
    return F.try_divide(F.sum("stars"), F.sum("rated")).cast("double")


def film_keys(films: DataFrame, *extra: str) -> DataFrame:
    """``movie_id``, the quote-free title key and ``extra`` columns of film rows with an id."""
    return films.where(F.col("movie_id").isNotNull()).select(
        "movie_id", clean_title("title").alias(KEY), *extra
    )


def film_copies(films: DataFrame, *by: str) -> DataFrame:
    """``movie_id``, title key, ``by`` columns and ``copies``: repeated film rows counted once.

    A line delivered again and again repeats its pairs; counting copies on the
    map side keeps a much-repeated line from crowding one task of the join.
    """
    return film_keys(films, *by).groupBy("movie_id", KEY, *by).agg(F.count(F.lit(1)).alias("copies"))


def weighted_pairs(films: DataFrame, totals: DataFrame, *by: str, how: str = "inner") -> DataFrame:
    """Film keys joined to per-film totals, the totals multiplied by the film row's copies."""
    return (
        film_copies(films, *by)
        .join(totals, "movie_id", how)
        .select(
            "movie_id",
            KEY,
            *by,
            (F.col("stars") * F.col("copies")).alias("stars"),
            (F.col("rated") * F.col("copies")).alias("rated"),
            (F.col("pairs") * F.col("copies")).alias("pairs"),
        )
    )


def average_by_title(
    films: DataFrame,
    totals: DataFrame,
    keep_year: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Report rows ``[by...], title, year, avrating`` from film rows and per-film totals.

    One row per distinct key (and ``by`` value) among films with at least one
    rating row. ``keep_year`` keeps the whole key as the title.
    """
    return average_pairs(weighted_pairs(films, totals, *by), keep_year, by)


def average_pairs(pairs: DataFrame, keep_year: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """The report rows of :func:`average_by_title` from the result of :func:`weighted_pairs`."""
    grouped = pairs.groupBy(*by, KEY).agg(mean_stars().alias("avrating"))
    title = F.col(KEY) if keep_year else short_title(KEY)
    return grouped.select(
        *by, title.alias("title"), title_year(KEY).alias("year"), "avrating"
    )


def report_order(report: DataFrame) -> DataFrame:
    """Newest first: year descending, then title ascending, by code point, NULLs last."""
    return report.orderBy(F.col("year").desc_nulls_last(), F.col("title").asc_nulls_last())


def genre_report(
    films: DataFrame,
    ratings: DataFrame,
    genre: str,
    keep_year: bool = False,
    value: str = "rating",
) -> DataFrame:
    """Title, year and average stars of the films matching ``genre``, newest first."""
    kept = films_matching(films, genre)
    report = average_by_title(kept, rating_totals(ratings, value), keep_year)
    return report_order(report)
