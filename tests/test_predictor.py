"""The rating predictor: targets of test pairs, and held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.functions.text import RFC4180
from cinelake.plans import predictor as P
from cinelake.sources.landing import rating_rows

ROW = "user_id INT, movie_id INT, rating DOUBLE, rated_at BIGINT"


def test_target_is_mean_of_latest_time(spark):
    late = P.CUTOFF + 100
    rows = spark.createDataFrame(
        [
            (1, 1, 4.0, late), (1, 1, 2.0, late), (1, 1, 5.0, late - 50), (1, 1, 1.0, P.CUTOFF - 1),
            (2, 1, 3.5, P.CUTOFF), (2, 1, 3.5, P.CUTOFF),  # an exact repeat
            (3, 2, 5.0, P.CUTOFF - 10),
        ],
        ROW,
    )
    got = {(r.user_id, r.movie_id): r.target for r in P.test_pairs(rows).collect()}
    assert got == {(1, 1): 3.0, (2, 1): 3.5}


def test_predictions_beat_the_mean_on_held_out_ratings(spark, data_root):
    log_dir = f"{data_root}/sf0.01"
    predicted = P.rating_predictor(spark, log_dir)
    rows = P.usable_ratings(rating_rows(spark, log_dir, dialect=RFC4180))
    mean = rows.where(F.col("rated_at") < P.CUTOFF).agg(F.avg("rating")).first()[0]
    pairs = P.test_pairs(rows)
    scored = pairs.join(predicted, ["user_id", "movie_id"], "left")
    r = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("predicted").alias("covered"),
        F.min("predicted").alias("lo"),
        F.max("predicted").alias("hi"),
        F.sqrt(F.avg((F.col("predicted") - F.col("target")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("target")) ** 2)).alias("baseline"),
    ).first()
    assert r.n == r.covered == predicted.count()
    assert 0.5 <= r.lo and r.hi <= 5.0
    assert r.model <= 0.95 * r.baseline
