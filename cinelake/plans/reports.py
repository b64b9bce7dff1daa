"""Genre reports over the landing logs.

The flagship report lists, for one genre, each film title without its year,
the year, and the average star rating, newest first. The variants differ only
in how the film and rating files are read (header skip, dialect, column
limits) or in keeping the year in the title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.functions.text import RFC4180
from cinelake.operators import genre as G
from cinelake.operators import genres as GS
from cinelake.plans import catalogue as C
from cinelake.sources import landing as LD

DEFAULT_GENRE = "Sci-Fi"


def genre_report(spark: SparkSession, log_dir: str, genre: str = DEFAULT_GENRE) -> DataFrame:
    """Flagship report: ``title, year, avrating`` for films matching ``genre``."""
    return G.genre_report(LD.movie_rows(spark, log_dir), LD.rating_rows(spark, log_dir), genre)


def genre_report_keep_year(spark: SparkSession, log_dir: str, genre: str = DEFAULT_GENRE) -> DataFrame:
    """As :func:`genre_report`, but the title keeps its year."""
    return G.genre_report(
        LD.movie_rows(spark, log_dir), LD.rating_rows(spark, log_dir), genre, keep_year=True
    )


def genre_report_rfc4180(spark: SparkSession, log_dir: str, genre: str = DEFAULT_GENRE) -> DataFrame:
    """The report over standard quoted CSV: comma titles kept, true half stars averaged."""
    films = LD.movie_rows(spark, log_dir, dialect=RFC4180)
    ratings = LD.rating_rows(spark, log_dir, dialect=RFC4180)
    return G.genre_report(films, ratings, genre)


def genre_report_alt(spark: SparkSession, log_dir: str, genre: str = DEFAULT_GENRE) -> DataFrame:
    """The report as the cluster job reads its sources: no header skip, second rating delivery."""
    films = C.parse_movie_lines_no_header(spark, log_dir)
    return G.genre_report(films, LD.rating_alt_rows(spark, log_dir), genre)


def genre_report_manual(spark: SparkSession, log_dir: str, genre: str = DEFAULT_GENRE) -> DataFrame:
    """The report over the hand-made film table whose titles and genres hold 100 characters."""
    films = C.parse_movie_lines_varchar100(spark, log_dir)
    return G.genre_report(films, LD.rating_rows(spark, log_dir), genre)


def all_genre_reports(spark: SparkSession, log_dir: str) -> DataFrame:
    """``genre, title, year, avrating`` for every genre of the catalogue, in one job."""
    totals = G.rating_totals(LD.rating_rows(spark, log_dir))
    return GS.all_genre_reports(LD.movie_rows(spark, log_dir), totals)


def genre_rating_summary(spark: SparkSession, log_dir: str) -> DataFrame:
    """``genre, films, ratings, avrating``: a catalogue overview per genre."""
    totals = G.rating_totals(LD.rating_rows(spark, log_dir))
    return GS.genre_rating_summary(LD.movie_rows(spark, log_dir), totals)
