"""Each query against its reference SQL run by DuckDB over the same landing logs."""

from __future__ import annotations

import pytest

from cinelake.plans import catalogue as C
from cinelake.plans import reference_sql as S
from cinelake.plans import reports as R
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (C.parse_movie_lines, S.PARSE_MOVIE_LINES_SQL),
    (C.parse_movie_lines_no_header, S.PARSE_MOVIE_LINES_NO_HEADER_SQL),
    (C.parse_movie_lines_varchar100, S.PARSE_MOVIE_LINES_VARCHAR100_SQL),
    (C.parse_rating_lines, S.PARSE_RATING_LINES_SQL),
    (C.parse_rating_alt_lines, S.PARSE_RATING_ALT_LINES_SQL),
    (C.title_parts, S.TITLE_PARTS_SQL),
    (C.films_in_genre, S.FILMS_IN_GENRE_SQL),
    (C.rows_per_source_file, S.ROWS_PER_SOURCE_FILE_SQL),
    (C.rating_lines_rejected, S.RATING_LINES_REJECTED_SQL),
    (C.rating_file_summary, S.RATING_FILE_SUMMARY_SQL),
    (R.genre_report, S.GENRE_REPORT_SQL),
    (R.genre_report_keep_year, S.GENRE_REPORT_KEEP_YEAR_SQL),
    (R.genre_report_alt, S.GENRE_REPORT_ALT_SQL),
    (R.genre_report_manual, S.GENRE_REPORT_MANUAL_SQL),
    (R.all_genre_reports, S.ALL_GENRE_REPORTS_SQL),
    (R.genre_rating_summary, S.GENRE_RATING_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, query, sql):
    log_dir = f"{data_root}/{scale}" if scale != "odd" else f"{data_root}/odd"
    actual = [tuple(r) for r in query(spark, log_dir).collect()]
    expected = duckdb_rows(log_dir, sql)
    assert_same_rows(actual, expected)
