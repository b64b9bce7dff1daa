"""Both sides of a checked delivery, each written without sorting the lines."""

from __future__ import annotations

import datetime
import uuid

from cinelake.jobs.quarantine import accepted_ratings, quarantine_rating_lines, rejected_ratings


def test_each_side_is_written_on_its_own(spark, scratch_dir, monkeypatch):
    def refuse(*columns):
        raise AssertionError("a write partitioned by the verdict sorts all lines of a task")

    # The last two lines are damaged for this test.
    lines = ["userId,movieId,rating,timestamp", "1,2,3.5,100", "1,3,4.0,200\r", "1,x,4.0,300", ""]
    landed = datetime.datetime(2020, 1, 1)
    rows = spark.createDataFrame(
        [("ratings/a.csv", landed, i, line) for i, line in enumerate(lines, 1)],
        "file_name string, file_modified timestamp, line_no int, line string",
    )
    monkeypatch.setattr(type(rows.write), "partitionBy", refuse)
    database = f"checks_{uuid.uuid4().hex[:8]}"
    folder = quarantine_rating_lines(spark, rows, scratch_dir, database)
    accepted = [("ratings/a.csv", 2, 1, 2, 3, 100), ("ratings/a.csv", 3, 1, 3, 4, 200)]
    rejected = [("ratings/a.csv", 4, "1,x,4.0,300", "movie_id"), ("ratings/a.csv", 5, "", "user_id")]
    for found in (accepted_ratings(spark, folder), spark.table(f"{database}.ratings_typed")):
        assert sorted(map(tuple, found.collect())) == accepted
    for found in (rejected_ratings(spark, folder), spark.table(f"{database}.rating_quarantine")):
        assert sorted(map(tuple, found.collect())) == rejected
    clean = quarantine_rating_lines(spark, rows.where("line_no < 4"), scratch_dir)
    assert accepted_ratings(spark, clean).count() == 2 and rejected_ratings(spark, clean).count() == 0
