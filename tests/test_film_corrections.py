"""Requested reports after film corrections, ratings under the text in force, and reports per rating file."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from cinelake.jobs.corrections import refresh_after_corrections, store_requested_reports
from cinelake.jobs.film_history import apply_film_lines
from cinelake.jobs.lineage import deliver_files, line_sources, withdraw_files
from cinelake.operators.spread import spread_join
from cinelake.operators.trends import genre_trends, rated_films
from cinelake.plans.reference_sql import REPORT_LINE_SOURCES_SQL
from cinelake.sinks import catalog
from cinelake.sources import landing
from tests.compare import assert_same_rows, duckdb_rows

LOG = "file_name string, file_modified timestamp_ntz, line_no int, line string"
REQUESTS = "request_id long, genre string, table_name string, database_name string, export_format string, requested_at timestamp_ntz"


def film_file(spark, name: str, year: int, *lines: str):
    rows = [(name, datetime(year, 1, 1), i, line) for i, line in enumerate(("movieId,title,genres", *lines), 1)]
    return spark.createDataFrame(rows, LOG)


def location(spark, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def test_corrections_mend_only_the_reports_they_change(spark, scratch_dir):
    requests = spark.createDataFrame([
        (1, "Drama", "old_name", "Corr", "csv", datetime(2020, 1, 1)), (2, "Sci-Fi", "scifi", "corr", "csv", datetime(2020, 1, 2)),
        (3, "Comedy", "comedy", "corr", "csv", datetime(2020, 1, 3)), (4, "Drama", "DRAMA", "corr", "csv", datetime(2020, 1, 4)),
        (5, "Drama(", "bad", "corr", "csv", datetime(2020, 1, 5)),
    ], REQUESTS)
    films = film_file(spark, "a.csv", 2001, "1,Up (2009),Sci-Fi", "2,Down (2001),Sci-Fi|Drama", "3,Up (2009),Sci-Fi", "4,Fun (2000),Comedy")
    ratings = spark.createDataFrame([(1, 2), (1, 4), (2, 5), (3, 1), (4, 3)], "movie_id int, rating int")
    store_requested_reports(spark, scratch_dir, "corr_state", requests, films, ratings, "t_")
    places = {t: location(spark, f"t_corr.{t}") for t in ("scifi", "comedy", "drama", "old_name")}

    # Film 3 gets a name of its own, film 2 leaves Drama, film 4 is written as before.
    updates = films.unionByName(film_file(spark, "b.csv", 2002, "3,Over (2009),Sci-Fi", "2,Down (2001),Sci-Fi", '4,"Fun (2000)",Comedy'))
    changes = refresh_after_corrections(spark, scratch_dir, "corr_state", requests, updates, "t_").collect()
    assert sorted(tuple(c) for c in changes) == [
        ("corr", "drama", "Down (2001)", "removed", 5.0, None), ("corr", "old_name", "Down (2001)", "removed", 5.0, None),
        ("corr", "scifi", "Over (2009)", "added", None, 1.0), ("corr", "scifi", "Up (2009)", "changed", 7 / 3, 3.0),
    ]
    assert {tuple(r) for r in spark.table("t_corr.scifi").collect()} == {
        ("Up (2009)", "2009", 3.0), ("Over (2009)", "2009", 1.0), ("Down (2001)", "2001", 5.0),
    }
    assert spark.table("t_corr.drama").count() == 0
    after = {t: location(spark, f"t_corr.{t}") for t in places}
    assert after["comedy"] == places["comedy"] and after["scifi"] != places["scifi"]
    assert refresh_after_corrections(spark, scratch_dir, "corr_state", requests, updates, "t_").isEmpty()
    assert {t: location(spark, f"t_corr.{t}") for t in places} == after


def test_a_stopped_refresh_is_made_up_for(spark, scratch_dir):
    requests = spark.createDataFrame([(1, ".", "every", "stopped", "csv", datetime(2020, 1, 1))], REQUESTS)
    films, ratings = film_file(spark, "a.csv", 2001, "1,Up (2009),Drama"), spark.createDataFrame([(1, 2)], "movie_id int, rating int")
    store_requested_reports(spark, scratch_dir, "stop_state", requests, films, ratings)
    updates = film_file(spark, "b.csv", 2002, "1,Up (2010),Drama")
    # The history has the correction already, the reports don't.
    apply_film_lines(spark, scratch_dir, "stop_state", "film_history", updates)
    changes = refresh_after_corrections(spark, scratch_dir, "stop_state", requests, updates)
    assert {c.change for c in changes.collect()} == {"added", "removed"}
    assert [r.title for r in spark.table("stopped.every").collect()] == ["Up (2010)"]


def test_ratings_go_with_the_text_in_force(spark):
    versions = [(1, 2000, "A", "Drama"), (1, 2010, "B", "Comedy|Comedy| Sci-Fi "), (1, 2015, "C", None), (2, 2005, "D", "Drama|(no genres listed)")]
    table = spark.createDataFrame([(m, datetime(y, 1, 1), t, g) for m, y, t, g in versions], "movie_id int, valid_from timestamp_ntz, title string, genres string")
    years = [1999, 2000, 2009, 2010, 2012, 2015, 2020]
    made = [(u, m, y, 3.0 + u % 2) for u in range(30) for m in (1, 2, 3) for y in years]
    rows = [(u, m, int((datetime(y, 1, 1) - datetime(1970, 1, 1)).total_seconds()), stars) for u, m, y, stars in made]
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rated_at long, rating double")

    expected, people = defaultdict(list), defaultdict(set)
    for user, movie, year, stars in made:
        own = [v for v in versions if v[0] == movie]
        for *_, genres in ([v for v in own if v[1] <= year] or own[:1])[-1:]:
            for genre in {g.strip() for g in (genres or "").split("|")} - {"", "(no genres listed)"}:
                expected[genre, year].append((movie, stars))
                people[genre, year].add(user)
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found = {(r.genre, r.year): (r.films, r.users, r.ratings, r.avrating) for r in genre_trends(ratings, table).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert found == {
            k: (len({m for m, _ in v}), len(people[k]), len(v), sum(s for _, s in v) / len(v)) for k, v in expected.items()
        }
    split = rated_films(ratings, table, rows_per_part=20)
    assert sorted(map(str, split.collect())) == sorted(map(str, rated_films(ratings, table).collect()))


def test_a_frequent_key_is_dealt_to_several_tasks(spark):
    rows = spark.range(10_000).select((F.col("id") % 100 == 0).cast("int").alias("k"), "id")
    lookup = spark.createDataFrame([(0, "hot"), (0, "twice"), (1, "cold"), (2, "unused")], "k int, name string")
    joined = spread_join(rows, lookup, ["k"], rows_per_part=500)
    assert joined.count() == 9900 * 2 + 100
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = spread_join(rows, lookup, ["k"], rows_per_part=500).where("name = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) >= 5 and max(r["count"] for r in tasks) < 5000


def test_files_are_withdrawn_and_delivered_again(spark, scratch_dir):
    films = spark.createDataFrame([(1, "Up (2009)", "Sci-Fi"), (2, '"Up (2009)"', "Sci-Fi"), (3, "Low (2001)", "Sci-Fi"), (4, "No (1999)", "Drama")],
                                  "movie_id int, title string, genres string")
    rows = [("a", 1, 4), ("a", 1, 4), ("b", 2, 1), ("b", 3, None), ("c", 3, 5), ("c", 4, 5), ("c", None, 1)]
    ratings = spark.createDataFrame(rows, "file_name string, movie_id int, rating int")
    report = deliver_files(spark, scratch_dir, "traced", "scifi", films, ratings)
    whole = {("Up (2009)", "2009", 3.0), ("Low (2001)", "2001", 5.0)}
    assert {tuple(r) for r in report.collect()} == whole
    assert {tuple(r) for r in line_sources(spark, scratch_dir, "traced", "scifi").collect()} == {
        ("Up (2009)", "a", 2, 1.0), ("Up (2009)", "b", 1, 4.0), ("Low (2001)", "b", 1, 5.0), ("Low (2001)", "c", 1, None),
    }
    for _ in range(2):
        assert {tuple(r) for r in withdraw_files(spark, scratch_dir, "traced", "scifi", ["a", "c", "x"]).collect()} == {
            ("Up (2009)", "2009", 1.0), ("Low (2001)", "2001", None),
        }
        place = location(spark, "traced.scifi")
    assert withdraw_files(spark, scratch_dir, "traced", "scifi", ["a"]).count() == 2 and location(spark, "traced.scifi") == place
    for _ in range(2):
        assert {tuple(r) for r in deliver_files(spark, scratch_dir, "traced", "scifi", films, ratings).collect()} == whole
    assert withdraw_files(spark, scratch_dir, "traced", "scifi", ["a", "b", "c"]).count() == 0
    assert catalog.read_table(spark, "traced", "scifi_files").count() == 0


def test_line_sources_match_reference_sql(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    deliver_files(spark, scratch_dir, "traced_sql", "scifi", landing.movie_rows(spark, folder), landing.rating_rows(spark, folder))
    assert_same_rows(line_sources(spark, scratch_dir, "traced_sql", "scifi").collect(), duckdb_rows(folder, REPORT_LINE_SOURCES_SQL))
