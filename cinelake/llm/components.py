"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinelake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    Takes links ``a, b`` (bigint, either direction, repeats allowed; a link with
    a null end or to itself is ignored) and returns ``id, component``, one row per
    id that has a link. Ids without links are absent.

    Alternates two steps until nothing changes: every id hands its larger, then
    its smaller neighbours to the smallest id it knows. The number of links never
    grows, and the steps needed grow with the logarithm of the longest path.
    """
    spark = links.sparkSession
    # Each link is kept as (id, smaller id).
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(spark, edges, "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(spark, small.union(lowest).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", F.col("b").alias("component")).distinct()
            )


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum: equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
