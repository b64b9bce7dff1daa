"""Reference SQL, in DuckDB's dialect, for the queries it can state exactly.

Each constant computes the same rows as the Spark query of the same name over
views named after the landing logs (``movie_lines``, ``rating_lines``,
``rating_alt_lines``, ``genre_requests``). The tests run both and compare.
The SQL is a second, independent statement of the rules: it pairs raw rows
directly instead of pre-aggregating ratings per film.
"""

from __future__ import annotations

# A line without one trailing carriage return.
_LINE = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

# Whitespace stripped around a title before its year is taken.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _int(field: str, sql_type: str = "INTEGER") -> str:
    head = f"regexp_extract({field}, '^[+-]?[0-9]*')"
    return (
        f"CASE WHEN regexp_full_match({field}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN "
        f"CASE WHEN regexp_matches({head}, '[0-9]') THEN TRY_CAST({head} AS {sql_type}) "
        f"ELSE 0 END END"
    )


def _ts(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?') "
        f"THEN TRY_CAST({field} AS TIMESTAMP) END"
    )


def _fields(table: str, n: int, where: str = "TRUE") -> str:
    cols = ", ".join(f"nullif(p[{i + 1}], '\\N') AS c{i + 1}" for i in range(n))
    return (
        f"SELECT file_name, line_no, {cols} FROM "
        f"(SELECT file_name, line_no, string_split({_LINE}, ',') AS p FROM {table} WHERE {where})"
    )


def _movies(where: str = "line_no > 1", cut: int | None = None) -> str:
    title, genres = ("c2", "c3") if cut is None else (f"substr(c2, 1, {cut})", f"substr(c3, 1, {cut})")
    return (
        f"SELECT file_name, line_no, {_int('c1')} AS movie_id, {title} AS title, {genres} AS genres "
        f"FROM ({_fields('movie_lines', 3, where)})"
    )


def _ratings() -> str:
    return (
        f"SELECT file_name, line_no, {_int('c1')} AS user_id, {_int('c2')} AS movie_id, "
        f"{_int('c3')} AS rating, {_int('c4', 'BIGINT')} AS rated_at "
        f"FROM ({_fields('rating_lines', 4, 'line_no > 1')})"
    )


def _ratings_alt() -> str:
    return (
        f"SELECT file_name, line_no, {_int('c1')} AS user_id, {_int('c2')} AS movie_id, "
        f"{_int('c3')} AS rating, {_ts('c4')} AS rated_at "
        f"FROM ({_fields('rating_alt_lines', 4)})"
    )


def _short(key: str) -> str:
    return f"substr({key}, 1, greatest(length({key}) - 6, 0))"


def _year(key: str) -> str:
    s = f"trim({key}, {_WS})"
    return f"CASE WHEN length({s}) < 5 THEN '' ELSE replace(right({s}, 5), ')', '') END"


def _report(films: str, ratings: str, genre: str = "Sci-Fi", keep_year: bool = False) -> str:
    title = "k" if keep_year else _short("k")
    return (
        f"SELECT {title} AS title, {_year('k')} AS year, avg(r.rating)::DOUBLE AS avrating "
        f"FROM (SELECT replace(m.title, '\"', '') AS k, r.rating FROM ({films}) m "
        f"JOIN ({ratings}) r ON m.movie_id = r.movie_id "
        f"WHERE regexp_matches(m.genres, '{genre}')) r GROUP BY k "
        f"ORDER BY year DESC NULLS LAST, title ASC NULLS LAST"
    )


def _genres() -> str:
    return (
        f"SELECT DISTINCT m.file_name, m.line_no, m.movie_id, m.title, trim(g.piece, {_WS}) AS genre "
        f"FROM ({_movies()}) m, unnest(string_split(m.genres, '|')) AS g(piece) "
        f"WHERE trim(g.piece, {_WS}) NOT IN ('', '(no genres listed)')"
    )


PARSE_MOVIE_LINES_SQL = _movies()
PARSE_MOVIE_LINES_NO_HEADER_SQL = _movies("TRUE")
PARSE_MOVIE_LINES_VARCHAR100_SQL = _movies("TRUE", 100)
PARSE_RATING_LINES_SQL = _ratings()
PARSE_RATING_ALT_LINES_SQL = _ratings_alt()

TITLE_PARTS_SQL = (
    f"SELECT file_name, line_no, movie_id, k AS clean_title, {_short('k')} AS short_title, "
    f"{_year('k')} AS year FROM (SELECT *, replace(title, '\"', '') AS k FROM ({_movies()}))"
)

FILMS_IN_GENRE_SQL = f"SELECT * FROM ({_movies()}) WHERE regexp_matches(genres, 'Sci-Fi')"

GENRE_REPORT_SQL = _report(_movies(), _ratings())
GENRE_REPORT_KEEP_YEAR_SQL = _report(_movies(), _ratings(), keep_year=True)
GENRE_REPORT_ALT_SQL = _report(_movies("TRUE"), _ratings_alt())
GENRE_REPORT_MANUAL_SQL = _report(_movies("TRUE", 100), _ratings())

ALL_GENRE_REPORTS_SQL = (
    f"SELECT genre, {_short('k')} AS title, {_year('k')} AS year, avg(rating)::DOUBLE AS avrating "
    f"FROM (SELECT g.genre, replace(g.title, '\"', '') AS k, r.rating FROM ({_genres()}) g "
    f"JOIN ({_ratings()}) r ON g.movie_id = r.movie_id) GROUP BY genre, k"
)

GENRE_RATING_SUMMARY_SQL = (
    f"SELECT g.genre, count(DISTINCT g.movie_id) AS films, count(r.movie_id) AS ratings, "
    f"avg(r.rating)::DOUBLE AS avrating "
    f"FROM ({_genres()}) g LEFT JOIN ({_ratings()}) r ON g.movie_id = r.movie_id GROUP BY g.genre"
)

ROWS_PER_SOURCE_FILE_SQL = (
    "SELECT 'movies' AS table_name, file_name, count(*) FILTER (WHERE line_no > 1) AS rows "
    "FROM movie_lines GROUP BY file_name UNION ALL "
    "SELECT 'ratings', file_name, count(*) FILTER (WHERE line_no > 1) FROM rating_lines "
    "GROUP BY file_name UNION ALL "
    "SELECT 'ratings_alt', file_name, count(*) FROM rating_alt_lines GROUP BY file_name"
)

RATING_LINES_REJECTED_SQL = (
    f"SELECT r.file_name, r.line_no, {_LINE} AS line, "
    "CASE WHEN user_id IS NULL THEN 'user_id' WHEN movie_id IS NULL THEN 'movie_id' "
    "WHEN rating IS NULL THEN 'rating' ELSE 'rated_at' END AS reason "
    f"FROM ({_ratings()}) r JOIN rating_lines l ON r.file_name = l.file_name AND r.line_no = l.line_no "
    "WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL"
)

MERGE_RATING_DELIVERIES_SQL = (
    "SELECT user_id, movie_id, arg_max({'r': rating}, ord).r AS rating, max(rated_at) AS rated_at FROM ("
    "SELECT r.user_id, r.movie_id, r.rating, r.rated_at, "
    "(r.rated_at, l.file_modified, r.file_name, r.line_no) AS ord "
    f"FROM ({_ratings()}) r JOIN rating_lines l ON r.file_name = l.file_name AND r.line_no = l.line_no "
    "WHERE r.user_id IS NOT NULL AND r.movie_id IS NOT NULL AND r.rated_at IS NOT NULL) "
    "GROUP BY user_id, movie_id"
)

RATING_FILE_SUMMARY_SQL = (
    "SELECT r.file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS accepted, "
    "count(*) FILTER (WHERE NOT ok) AS rejected, "
    "count(DISTINCT user_id) FILTER (WHERE ok) AS users, "
    "count(DISTINCT movie_id) FILTER (WHERE ok) AS films, "
    "min(rated_at) FILTER (WHERE ok AND rated_at < 10000000000) AS first_rated_at, "
    "max(rated_at) FILTER (WHERE ok AND rated_at < 10000000000) AS last_rated_at, "
    "count(*) FILTER (WHERE ok AND rated_at >= 10000000000) AS not_seconds, "
    "max(l.file_modified) AS landed_at, "
    "CAST(epoch(max(l.file_modified)) AS BIGINT) "
    "- max(rated_at) FILTER (WHERE ok AND rated_at < 10000000000) AS landing_delay_s "
    "FROM (SELECT *, user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL "
    f"AND rated_at IS NOT NULL AS ok FROM ({_ratings()})) r "
    "JOIN rating_lines l ON r.file_name = l.file_name AND r.line_no = l.line_no GROUP BY r.file_name"
)

# Each report line's rating files, and its average without the file.
REPORT_LINE_SOURCES_SQL = f"""
WITH pairs AS (
  SELECT replace(title, '"', '') AS title, r.file_name, rating
  FROM ({_movies()}) f JOIN ({_ratings()}) r USING (movie_id) WHERE regexp_matches(genres, 'Sci-Fi')
), sums AS (
  SELECT title, file_name, count(*) AS pairs, coalesce(sum(rating), 0) AS stars, count(rating) AS rated FROM pairs GROUP BY ALL
)
SELECT title, file_name, pairs,
  (sum(stars) OVER t - stars) / nullif(sum(rated) OVER t - rated, 0)::DOUBLE AS avrating_without
FROM sums WINDOW t AS (PARTITION BY title)
"""
