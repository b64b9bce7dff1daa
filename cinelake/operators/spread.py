"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rows of one key that go to one task.
ROWS_PER_PART = 1_000_000


def spread_join(rows: DataFrame, lookup: DataFrame, on: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, a key of many rows being dealt to several tasks.

    The rows of such a key are dealt by their hash, and what ``lookup`` has for it is copied to each part. At
    most one key in ``rows_per_part`` rows is frequent, which bounds the list of them that every task gets.
    """
    frequent = rows.groupBy(*on).agg(F.ceil(F.count("*") / rows_per_part).alias("_parts")).where("_parts > 1")
    dealt = rows.withColumn("_spread", F.xxhash64(*rows.columns)).join(F.broadcast(frequent), on, "left")
    dealt = dealt.withColumn("_part", F.coalesce(F.pmod("_spread", "_parts"), F.lit(0))).drop("_spread", "_parts")
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1)
    copied = lookup.join(F.broadcast(frequent), on, "left").withColumn("_part", F.explode(parts)).drop("_parts")
    return dealt.join(copied, [*on, "_part"]).drop("_part")
