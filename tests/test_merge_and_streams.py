"""Upserts of rating deliveries and the streaming jobs, with stops and restarts."""

from __future__ import annotations

import datetime
import os
import shutil
import uuid

from cinelake.jobs.merge import merge_rating_rows
from cinelake.operators.merge import latest_per_key

ROW = "user_id INT, movie_id INT, rating INT, rated_at BIGINT, file_modified TIMESTAMP, file_name STRING, line_no INT"
EARLY, LATE = datetime.datetime(2020, 1, 1), datetime.datetime(2021, 1, 1)

# Made-up deliveries: a re-rating, a tie on time decided by landing order, a
# NULL rating that is the latest, an exact repeat and a row without a time.
ROWS = [
    (1, 10, 3, 100, EARLY, "a.csv", 2),
    (1, 10, 5, 200, EARLY, "a.csv", 3),
    (2, 10, 4, 300, EARLY, "a.csv", 4),
    (2, 10, 1, 300, LATE, "b.csv", 2),
    (3, 11, 4, 50, EARLY, "a.csv", 5),
    (3, 11, None, 60, LATE, "b.csv", 3),
    (1, 10, 5, 200, LATE, "b.csv", 4),
    (4, 12, 2, None, LATE, "b.csv", 5),
]
EXPECTED = {(1, 10, 5, 200), (2, 10, 1, 300), (3, 11, None, 60)}


def test_latest_per_key_is_order_independent(spark):
    df = spark.createDataFrame(ROWS, ROW).where("rated_at IS NOT NULL")
    got = {tuple(r)[:4] for r in latest_per_key(df).collect()}
    assert got == EXPECTED


def test_merge_in_landing_order_and_rerun(spark, scratch_dir):
    db = f"ratings_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame(ROWS, ROW)
    merge_rating_rows(spark, scratch_dir, db, "current", df.where(f"file_name = 'a.csv'"))
    before = merge_rating_rows(spark, scratch_dir, db, "current", df.where(f"file_name = 'b.csv'")).inputFiles()
    table = merge_rating_rows(spark, scratch_dir, db, "current", df.where(f"file_name = 'b.csv'"))
    assert {tuple(r)[:4] for r in table.select("user_id", "movie_id", "rating", "rated_at").collect()} == EXPECTED
    # Merging the same rows again wrote nothing.
    assert sorted(table.inputFiles()) == sorted(before)


RATING_FILES = {
    "r-000.csv": "userId,movieId,rating,timestamp\n1,1,4.5,900000001\n2,1,3.0,900000002\n",
    "r-001.csv": "userId,movieId,rating,timestamp\r\n1,2,5.0,900000004\r\n1,2,5.0,900000004\r\n",
    "r-002.csv": "userId,movieId,rating,timestamp\n\n1,3,abc,900000005\n1,3,2.5,900000006",
}


def _land(staging, watched, name):
    shutil.move(os.path.join(staging, name), os.path.join(watched, name))
