"""Merge job: upsert rating deliveries into a current-ratings table.

The table holds each user's latest rating of each film together with where
it came from (``file_modified``, ``file_name``, ``line_no``), so that a later
merge can tell which of two rows wins (see :mod:`cinelake.operators.merge`).

The table is stored bucketed by ``(user_id, movie_id)``. A merge reduces the
new rows to one winner per key (combined on the map side), shuffles only that
batch into the table's buckets, and full-outer-joins it with the stored rows
bucket by bucket: the stored table, which grows with every delivery, is
scanned but never shuffled. The result is written, bucketed again, into a
fresh folder and the table is then pointed at it, so readers never see a
half-written table and a failed merge leaves the previous version in place.
Merging rows already merged writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinelake.operators.merge import KEY, ORDER, PAYLOAD, latest_per_key, mergeable
from cinelake.sinks import catalog

COLUMNS = [*KEY, *PAYLOAD]


def merge_rating_rows(
    spark: SparkSession,
    store_root: str,
    database: str,
    table: str,
    rows: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert typed rating rows (with ``file_modified``) into ``database.table``; return it.

    Rows lacking a user, film or time are not merged. A new table gets
    ``buckets`` buckets, by default the session's shuffle partitions: the
    batch's own aggregation then already lands in the table's buckets and is
    shuffled once. Size it at about one bucket per 128 MB of stored rows.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    database = catalog.require_identifier(database, "database")
    table = catalog.require_identifier(table, "table")
    root = store_root.rstrip("/")
    catalog.ensure_database(spark, database, f"{root}/{database}.db")
    rows = mergeable(rows).select(*COLUMNS)
    batch = latest_per_key(rows)
    location = f"{root}/{database}.db/{table}/v-{uuid.uuid4().hex}"
    if not catalog.table_exists(spark, database, table):
        _write_bucketed(batch, database, table, location, buckets)
        return catalog.read_table(spark, database, table)

    current = catalog.read_table(spark, database, table)
    # A key's latest row is newer than the stored one if any of its rows is, so the rows needn't be reduced to tell.
    if _paired(current, rows, "right_outer").where(_newer()).isEmpty():
        return current
    stored_buckets = _bucket_count(spark, database, table) or buckets
    merged = upsert(current, batch)
    staged = f"{table}__next_{uuid.uuid4().hex[:12]}"
    _write_bucketed(merged, database, staged, location, stored_buckets)
    catalog.drop_table(spark, database, staged)
    catalog.switch_location(spark, database, table, location)
    return catalog.read_table(spark, database, table)


def upsert(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``current`` replaced by ``batch`` rows that win on the merge order; new keys added."""
    joined, newer = _paired(current, batch, "full_outer"), _newer()
    return joined.select(
        *[F.coalesce(F.col(f"c.{k}"), F.col(f"b.{k}")).alias(k) for k in KEY],
        *[F.when(newer, F.col(f"b.{p}")).otherwise(F.col(f"c.{p}")).alias(p) for p in PAYLOAD],
    )


def _paired(current: DataFrame, batch: DataFrame, how: str) -> DataFrame:
    """Stored rows (``c``) beside the batch's rows (``b``) of the same key."""
    return current.alias("c").join(batch.alias("b"), [F.col(f"c.{k}") == F.col(f"b.{k}") for k in KEY], how)


def _newer() -> Column:
    """Whether a pair's batch row replaces or adds to what is stored."""
    stored, new = (F.struct(*[F.col(f"{side}.{o}") for o in ORDER]) for side in "cb")
    return F.col("c.rated_at").isNull() | (F.col("b.rated_at").isNotNull() & (new > stored))


def _write_bucketed(df: DataFrame, database: str, table: str, location: str, buckets: int) -> None:
    (
        df.write.mode("errorifexists")
        .format("parquet")
        .bucketBy(buckets, *KEY)
        .sortBy(*KEY)
        .option("path", location)
        .saveAsTable(f"{database}.{table}")
    )


def _bucket_count(spark: SparkSession, database: str, table: str) -> int | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {catalog.qualified(database, table)}").collect():
        if row[0] == "Num Buckets":
            return int(row[1])
    return None
