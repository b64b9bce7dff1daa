"""Predict users' star ratings of films from their earlier ratings.

The model is the classic baseline predictor: the global mean plus a
regularised film offset and a regularised user offset,
``mean + film_bias + user_bias``, fitted by a few rounds of alternating
least squares on the offsets. Every round is two grouped aggregations (per
film, per user) and two joins of one-row-per-key tables, so it scales with
the data; the hot film and the heavy user are combined on the map side like
any other key. Predictions are clipped to the star range.

Only ratings before the cut-off train the model. Test pairs are the distinct
(user, film) pairs rated at or after it; their target is the mean stars of
the pair's latest rating time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelake.functions.text import RFC4180
from cinelake.session import materialize
from cinelake.sources.landing import rating_rows

# Ratings before this instant (2020-01-01 00:00 UTC, epoch seconds) train the model.
CUTOFF = 1577836800
# Valid stars and epoch-second times.
MIN_STARS, MAX_STARS = 0.5, 5.0
MAX_EPOCH = 10**10
# Shrinkage of film and user offsets towards zero, in pseudo-ratings.
FILM_SHRINK, USER_SHRINK = 10.0, 5.0
ROUNDS = 3


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with user and film, stars from 0.5 to 5.0 and a plausible epoch-second time."""
    return ratings.where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").between(MIN_STARS, MAX_STARS)
        & F.col("rated_at").between(0, MAX_EPOCH)
    ).select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"), "rated_at")


def pair_sums(train: DataFrame) -> DataFrame:
    """``user_id, movie_id, stars, n``: training stars summed per (user, film) pair.

    Repeated lines and re-ratings collapse here (combined on the map side), so
    the fitting rounds join one row per pair, however many copies a line has.
    """
    return train.groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias("stars"), F.count(F.lit(1)).alias("n")
    )


def fit_biases(train: DataFrame, rounds: int = ROUNDS) -> tuple[float, DataFrame, DataFrame]:
    """Return ``(mean, film_bias, user_bias)``: the mean stars and two one-row-per-key frames.

    Each round fits film offsets to the residuals left by the user offsets and
    then user offsets to the residuals left by the film offsets (alternating
    least squares with shrinkage). Offsets of one round are written to the
    checkpoint folder when one is set, so later rounds do not recompute them.
    """
    spark = train.sparkSession
    pairs = materialize(spark, pair_sums(train), "pairs")
    totals = pairs.agg(F.sum("stars").alias("s"), F.sum("n").alias("n")).first()
    mean = (totals["s"] / totals["n"]) if totals["n"] else 0.0

    def residual(offset):
        # Sum over a pair's rows of (stars - mean - offset) = stars - n * (mean + offset).
        return F.col("stars") - F.col("n") * (F.lit(mean) + F.coalesce(offset, F.lit(0.0)))

    users = None
    films = None
    for _ in range(rounds):
        with_users = pairs if users is None else pairs.join(users, "user_id", "left")
        user_part = F.col("b_user") if users is not None else F.lit(0.0)
        films = materialize(
            spark,
            with_users.groupBy("movie_id").agg(
                (F.sum(residual(user_part)) / (F.sum("n") + FILM_SHRINK)).alias("b_film")
            ),
            "film-bias",
        )
        users = materialize(
            spark,
            pairs.join(films, "movie_id", "left")
            .groupBy("user_id")
            .agg((F.sum(residual(F.col("b_film"))) / (F.sum("n") + USER_SHRINK)).alias("b_user")),
            "user-bias",
        )
    return mean, films, users


def test_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (user, film) pairs rated at or after the cut-off with their target stars.

    The target is the mean stars of the pair's latest rating time. Two
    aggregations, no join: rows are first summed per (user, film, time), then
    the latest time of each pair is picked with ``max_by``.
    """
    per_time = (
        rows.where(F.col("rated_at") >= CUTOFF)
        .groupBy("user_id", "movie_id", "rated_at")
        .agg(F.sum("rating").alias("stars"), F.count(F.lit(1)).alias("n"))
    )
    latest = F.max_by(F.struct("stars", "n"), "rated_at")
    return per_time.groupBy("user_id", "movie_id").agg(latest.alias("l")).select(
        "user_id", "movie_id", (F.col("l.stars") / F.col("l.n")).alias("target")
    )


def predict(mean: float, films: DataFrame, users: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user_id, movie_id, predicted`` for ``pairs``; unknown users or films get no offset."""
    raw = (
        F.lit(mean) + F.coalesce(F.col("b_film"), F.lit(0.0)) + F.coalesce(F.col("b_user"), F.lit(0.0))
    )
    return (
        pairs.select("user_id", "movie_id")
        .join(films, "movie_id", "left")
        .join(users, "user_id", "left")
        .select(
            "user_id",
            "movie_id",
            F.least(F.greatest(raw, F.lit(MIN_STARS)), F.lit(MAX_STARS)).alias("predicted"),
        )
    )


def rating_predictor(spark: SparkSession, log_dir: str) -> DataFrame:
    """Predicted stars for every (user, film) pair rated after the cut-off."""
    # Training and test pairs both come from the typed rows, and every fitting
    # round rereads the training rows: keep them parsed, not as text.
    rows = materialize(spark, usable_ratings(rating_rows(spark, log_dir, dialect=RFC4180)), "ratings")
    train = rows.where(F.col("rated_at") < CUTOFF)
    mean, films, users = fit_biases(train)
    return predict(mean, films, users, test_pairs(rows))

