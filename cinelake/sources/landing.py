"""The landing log: every delivered text file kept as one row per physical line.

A landing log table has ``file_name`` (path relative to the lake root),
``file_modified`` (when the file landed), ``line_no`` (1-based) and ``line``
(the line without its newline). Writing a file's lines in ``line_no`` order
gives back the delivered file, so a log can be typed exactly as a text table
over the delivery folder would read it, while keeping each row's file and line.

Logs are Parquet: the scan reads only the columns a query uses, and the
header filter (``line_no > 1``) is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelake.functions.text import HIVE
from cinelake.sources import layouts as L
from cinelake.sources.parse import parse_lines

MOVIE_LINES = "movie_lines"
RATING_LINES = "rating_lines"
RATING_ALT_LINES = "rating_alt_lines"
GENRE_REQUESTS = "genre_requests"


def landing_table(spark: SparkSession, log_dir: str, name: str) -> DataFrame:
    """Read the landing log ``name`` stored as ``{log_dir}/{name}.parquet``; Spark splits its files."""
    return spark.read.parquet(f"{log_dir.rstrip('/')}/{name}.parquet")


def data_lines(lines: DataFrame, skip_header: bool = True) -> DataFrame:
    """Lines of a log, without line 1 of each file when ``skip_header``."""
    return lines.where(F.col("line_no") > 1) if skip_header else lines


def movie_rows(
    spark: SparkSession,
    log_dir: str,
    dialect: str = HIVE,
    skip_header: bool = True,
    varchar: int | None = None,
) -> DataFrame:
    """Typed film rows: ``file_name, line_no, movie_id, title, genres``.

    ``varchar`` cuts title and genres to that many characters, as a table that
    declares them ``VARCHAR(n)`` stores them.
    """
    lines = data_lines(landing_table(spark, log_dir, MOVIE_LINES), skip_header)
    cut = {"title": varchar, "genres": varchar} if varchar else None
    return parse_lines(lines, L.MOVIES, dialect, varchar=cut)


def rating_rows(spark: SparkSession, log_dir: str, dialect: str = HIVE) -> DataFrame:
    """Typed rating rows: ``file_name, line_no, user_id, movie_id, rating, rated_at``.

    ``hive`` gives whole-number stars; ``rfc4180`` gives decimal stars.
    """
    layout = L.RATINGS if dialect == HIVE else L.RATINGS_DECIMAL
    lines = data_lines(landing_table(spark, log_dir, RATING_LINES))
    return parse_lines(lines, layout, dialect)


def rating_alt_rows(spark: SparkSession, log_dir: str) -> DataFrame:
    """The second rating delivery, every line (headers included), text time as a timestamp."""
    lines = landing_table(spark, log_dir, RATING_ALT_LINES)
    return parse_lines(lines, L.RATINGS_ALT, HIVE)
