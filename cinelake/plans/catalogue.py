"""Typed views of the landing logs and checks on the catalogue.

Each function takes a session and the folder holding the landing logs
(``movie_lines``, ``rating_lines``, ``rating_alt_lines``, ``genre_requests``)
and returns a lazy DataFrame. The typed views are narrow (scan and parse
only); the per-file counts and audits aggregate per file, combined on the map
side before their one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelake.functions.text import HIVE, RFC4180
from cinelake.functions.titles import clean_title, short_title, title_year
from cinelake.operators.genre import films_matching
from cinelake.operators.quality import rejected_lines, with_reason
from cinelake.operators.requests import latest_valid_per_target, request_log, validate_requests
from cinelake.sources import landing as LD
from cinelake.sources import layouts as L
from cinelake.sources.parse import parse_lines

# Character limit of the hand-made film table's title and genres columns.
MANUAL_VARCHAR = 100


def parse_movie_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Film rows as the text table reads them, each file's header skipped."""
    return LD.movie_rows(spark, log_dir)


def parse_movie_lines_no_header(spark: SparkSession, log_dir: str) -> DataFrame:
    """Film rows with no header skip: a header becomes a row with a NULL id."""
    return LD.movie_rows(spark, log_dir, skip_header=False)


def parse_movie_lines_varchar100(spark: SparkSession, log_dir: str) -> DataFrame:
    """The hand-made film table: no header skip, title and genres cut to 100 characters."""
    return LD.movie_rows(spark, log_dir, skip_header=False, varchar=MANUAL_VARCHAR)


def parse_movie_lines_rfc4180(spark: SparkSession, log_dir: str) -> DataFrame:
    """Film rows read as standard quoted CSV, so titles keep their commas and quotes."""
    return LD.movie_rows(spark, log_dir, dialect=RFC4180)


def parse_rating_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Rating rows with whole-number stars and epoch times, each file's header skipped."""
    return LD.rating_rows(spark, log_dir)


def parse_rating_lines_rfc4180(spark: SparkSession, log_dir: str) -> DataFrame:
    """Rating rows read as standard quoted CSV with decimal stars."""
    return LD.rating_rows(spark, log_dir, dialect=RFC4180)


def parse_rating_alt_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """The second rating delivery, headers included, text times typed as timestamps."""
    return LD.rating_alt_rows(spark, log_dir)


def title_parts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every catalogue title split into the report's key, short title and year."""
    films = LD.movie_rows(spark, log_dir)
    key = clean_title("title")
    return films.select(
        "file_name",
        "line_no",
        "movie_id",
        key.alias("clean_title"),
        short_title(key).alias("short_title"),
        title_year(key).alias("year"),
    )


def films_in_genre(spark: SparkSession, log_dir: str, genre: str = "Sci-Fi") -> DataFrame:
    """All film rows whose genres match the regular expression ``genre``."""
    return films_matching(LD.movie_rows(spark, log_dir), genre)


def rows_per_source_file(spark: SparkSession, log_dir: str) -> DataFrame:
    """How many rows each delivered file yields to its typed table.

    Header lines are not rows of ``movies`` and ``ratings`` but are rows of
    ``ratings_alt``, which is read without a header skip. Blank lines count.
    """
    sources = [
        ("movies", LD.MOVIE_LINES, True),
        ("ratings", LD.RATING_LINES, True),
        ("ratings_alt", LD.RATING_ALT_LINES, False),
    ]
    counts = [
        LD.landing_table(spark, log_dir, name)
        .groupBy("file_name")
        .agg(F.count_if(F.col("line_no") > 1 if skip else F.lit(True)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "file_name", "rows")
        for table, name, skip in sources
    ]
    return reduce(DataFrame.unionByName, counts)


def rating_lines_rejected(spark: SparkSession, log_dir: str) -> DataFrame:
    """Rating lines that do not type cleanly, with the first field that failed."""
    lines = LD.data_lines(LD.landing_table(spark, log_dir, LD.RATING_LINES))
    typed = parse_lines(lines, L.RATINGS, HIVE, keep=("file_name", "line_no", "line"))
    return rejected_lines(typed)


def validate_genre_requests(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every report request with its verdict: ``request_id, valid, reason``."""
    requests = LD.landing_table(spark, log_dir, LD.GENRE_REQUESTS)
    return validate_requests(requests).select("request_id", "valid", "reason")


def request_outcomes(spark: SparkSession, log_dir: str) -> DataFrame:
    """What serving the request log does with each request, decided before anything runs.

    ``outcome`` is ``ran`` for the last valid request of each target (database
    and table, compared without case), ``superseded`` for earlier valid
    requests of the same target and ``skipped`` for invalid ones, whose
    ``reason`` names the first failed check.
    """
    requests = LD.landing_table(spark, log_dir, LD.GENRE_REQUESTS)
    checked = validate_requests(requests)
    return request_log(checked, latest_valid_per_target(checked)).select(
        "request_id", "genre", "database_name", "table_name", "outcome", "reason"
    )


def rating_file_summary(spark: SparkSession, log_dir: str) -> DataFrame:
    """An audit row per delivered rating file, for checking deliveries before reports run.

    ``lines`` (header excluded, blank lines included), ``accepted`` and
    ``rejected`` rows (see :func:`rating_lines_rejected`), distinct ``users``
    and ``films`` among accepted rows, their first and last ``rated_at``,
    ``landed_at`` and ``landing_delay_s``: seconds from the last rating time to
    the landing time. These use only times written in epoch seconds (below
    10^10) and are NULL without any; ``not_seconds`` counts the other accepted rows.
    """
    lines = LD.data_lines(LD.landing_table(spark, log_dir, LD.RATING_LINES))
    typed = with_reason(parse_lines(lines, L.RATINGS, HIVE, keep=("file_name", "line_no", "file_modified")))
    ok = F.col("reason").isNull()
    seconds = F.when(ok & (F.col("rated_at") < 10**10), F.col("rated_at"))
    summary = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
        F.count_distinct(F.when(ok, F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(ok, F.col("movie_id"))).alias("films"),
        F.min(seconds).alias("first_rated_at"),
        F.max(seconds).alias("last_rated_at"),
        F.count_if(ok & (F.col("rated_at") >= 10**10)).alias("not_seconds"),
        F.max("file_modified").alias("landed_at"),
    )
    return summary.withColumn(
        "landing_delay_s", F.unix_timestamp("landed_at") - F.col("last_rated_at")
    )
