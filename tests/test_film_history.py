"""Film versions across deliveries, and reruns that write nothing."""

from __future__ import annotations

from datetime import datetime

from cinelake.jobs.film_history import apply_film_lines

LOG = "file_name string, file_modified timestamp_ntz, line_no int, line string"


def landed(spark, name: str, day: int, *lines: str):
    at = datetime(2020, 1, day)
    return spark.createDataFrame([(name, at, i + 1, line) for i, line in enumerate(("movieId,title,genres", *lines))], LOG)


def versions(table):
    rows = table.orderBy("movie_id", "valid_from").collect()
    return [(r.movie_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.title, r.genres) for r in rows]


def test_versions_open_and_close_and_reruns_write_nothing(spark, scratch_dir):
    first = landed(spark, "a.csv", 1, "1,Up,Comedy", "1,Up (2009),Comedy", '2,"Signal, The (2001)",Sci-Fi', "x,No id,Drama", "3,Quiet,")
    second = landed(spark, "b.csv", 2, "1,Up (2009),Comedy", "2,Signal (2001),Sci-Fi", "3,Quiet,")
    third = landed(spark, "c.csv", 3, '2,"Signal, The (2001)",Sci-Fi', "3,Quiet,Drama")
    apply_film_lines(spark, scratch_dir, "film_history", "films_held", first)
    table = apply_film_lines(spark, scratch_dir, "film_history", "films_held", first.union(second).union(third))
    expected = [
        (1, 1, None, "Up (2009)", "Comedy"),
        (2, 1, 2, "Signal, The (2001)", "Sci-Fi"),
        (2, 2, 3, "Signal (2001)", "Sci-Fi"),
        (2, 3, None, "Signal, The (2001)", "Sci-Fi"),
        (3, 1, 3, "Quiet", None),
        (3, 3, None, "Quiet", "Drama"),
    ]
    assert versions(table) == expected
    before = sorted(table.inputFiles())
    again = apply_film_lines(spark, scratch_dir, "film_history", "films_held", second)
    assert sorted(again.inputFiles()) == before and versions(again) == expected
