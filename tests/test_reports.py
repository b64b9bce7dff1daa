"""Genre reports on the worked examples, in order, in both dialects."""

from __future__ import annotations

import pytest

from cinelake.functions.text import HIVE, RFC4180
from cinelake.operators import genre as G
from cinelake.operators import genres as GS
from cinelake.sources import layouts as L
from cinelake.sources.landing import data_lines
from cinelake.sources.parse import parse_lines
from tests.lines import MOVIES_CSV, RATINGS_CSV, lines_frame


def _sources(spark, dialect):
    films = parse_lines(data_lines(lines_frame(spark, {"m.csv": MOVIES_CSV})), L.MOVIES, dialect)
    layout = L.RATINGS if dialect == HIVE else L.RATINGS_DECIMAL
    ratings = parse_lines(data_lines(lines_frame(spark, {"r.csv": RATINGS_CSV})), layout, dialect)
    return films, ratings


HIVE_REPORT = [
    ("Night", "Shift", 3.0),
    ("Orbit ", "2010", 2.0),
    ("Drift (", "2005", 1.0),
    ("Été ", "2003", None),
    ("Orbit ", "1999", 7 / 3),
    ("The Big Moon ", "1985", 4.0),
    ("", "", 5.0),
]

RFC_REPORT = [
    ("Night", "Shift", 3.5),
    ("Orbit ", "2010", 2.5),
    ("Drift (", "2005", 1.0),
    ("Été ", "2003", None),
    ("Signal, The ", "2001", 5.0),
    ("Orbit ", "1999", 8 / 3),
    ("The Big Moon ", "1985", 4.0),
    ("", "", 5.0),
]


@pytest.mark.parametrize("dialect,expected", [(HIVE, HIVE_REPORT), (RFC4180, RFC_REPORT)])
def test_sci_fi_report_in_order(spark, dialect, expected):
    films, ratings = _sources(spark, dialect)
    rows = [tuple(r) for r in G.genre_report(films, ratings, "Sci-Fi").collect()]
    assert rows == expected


def test_other_patterns(spark):
    films, ratings = _sources(spark, HIVE)
    comedy = [tuple(r) for r in G.genre_report(films, ratings, "Comedy").collect()]
    assert comedy == [("Orbit ", "1999", 0.0), ("Picnic ", "1994", 4.0)]
    assert G.genre_report(films, ratings, "SciFi").count() == 0


def test_keep_year_titles(spark):
    films, ratings = _sources(spark, HIVE)
    titles = [r.title for r in G.genre_report(films, ratings, "Sci-Fi", keep_year=True).collect()]
    assert titles == ["Night Shift", "Orbit (2010)", "Drift (2005) ", "Été (2003)", "Orbit (1999)",
                      "The Big Moon (1985)", "Up"]


def test_pre_aggregation_equals_pairing_rows(spark):
    """Totals per film joined to films give the same averages as pairing raw rows."""
    films, ratings = _sources(spark, HIVE)
    films = films.unionByName(films)  # a repeated catalogue line repeats its pairs
    kept = G.films_matching(films, "Sci-Fi")
    pairs = kept.join(ratings.where("movie_id IS NOT NULL"), "movie_id")
    direct = {
        r["k"]: r["a"]
        for r in pairs.selectExpr("replace(title, '\"', '') AS k", "rating")
        .groupBy("k").agg({"rating": "avg"}).withColumnRenamed("avg(rating)", "a").collect()
    }
    via_totals = {
        r["title_key"]: r["avrating"]
        for r in G.film_keys(kept).join(G.rating_totals(ratings), "movie_id")
        .groupBy("title_key").agg(G.mean_stars().alias("avrating")).collect()
    }
    assert via_totals == direct


def test_genre_membership(spark):
    logs = lines_frame(spark, {"m.csv": "h\n1,A (2000), Drama |Comedy|Drama\n2,B (2001),(no genres listed)\n"
                                        "3,C (2002),\n4,D (2003),\\N\n5,E (2004),drama||Sci-Fi"})
    films = parse_lines(data_lines(logs), L.MOVIES)
    got = sorted((r.movie_id, r.genre) for r in GS.film_genres(films).collect())
    assert got == [(1, "Comedy"), (1, "Drama"), (5, "Sci-Fi"), (5, "drama")]


def test_genre_summary_counts_pairs_and_films(spark):
    films, ratings = _sources(spark, HIVE)
    summary = {r.genre: tuple(r)[1:] for r in GS.genre_rating_summary(films, G.rating_totals(ratings)).collect()}
    # Comedy: films 4 and 10; pairs: one rating of 4, one of 10; stars 0 and 4.
    assert summary["Comedy"] == (2, 2, 2.0)
    assert summary["Action"] == (1, 2, 3.5)
    # The comma title spills into the genres field when quotes are ordinary characters.
    assert set(summary) == {"Action", "Sci-Fi", "Comedy", "sci-fi", 'The (2001)"'}


def test_rating_file_summary_by_hand(spark, tmp_path):
    from cinelake.plans import catalogue

    # Made-up delivery: a header, a millisecond time, a bad star and a blank line.
    text = "userId,movieId,rating,timestamp\n1,5,4.0,100\n2,5,3.5,1000000000000\n3,6,abc,50\n\n1,6,2.0,200"
    lines_frame(spark, {"lake/ratings/r.csv": text}).write.parquet(str(tmp_path / "rating_lines.parquet"))
    row = catalogue.rating_file_summary(spark, str(tmp_path)).first()
    landed = int(row.landed_at.timestamp())
    assert (row.lines, row.accepted, row.rejected, row.users, row.films) == (5, 3, 2, 2, 2)
    assert (row.first_rated_at, row.last_rated_at, row.not_seconds) == (100, 200, 1)
    assert row.landing_delay_s == landed - 200
