"""Quarantine job: typed ratings beside the lines that did not type cleanly.

Every rating line is typed and judged in the same projection. Each side is written on
its own to the folder of its verdict: one write of both would sort all lines of a task
by the verdict, in memory that grows with them. The accepted side keeps the
typed values only; the rejected side keeps the original line and the first
field that failed. A run writes into a folder of its own, so a stopped run
never mixes with a finished one; registering a run points the catalog's
tables at its folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelake.functions.text import HIVE, drop_trailing_cr, literal
from cinelake.operators.quality import with_reason
from cinelake.sinks import catalog
from cinelake.sources import layouts as L
from cinelake.sources.landing import data_lines
from cinelake.sources.parse import parse_lines

TYPED = ["file_name", "line_no", "user_id", "movie_id", "rating", "rated_at"]


def quarantine_rating_lines(
    spark: SparkSession, lines: DataFrame, out_root: str, database: str | None = None
) -> str:
    """Type landing-log rating lines; write accepted and rejected rows under one new folder.

    Returns the folder; :func:`accepted_ratings` and :func:`rejected_ratings`
    read its two sides. With ``database``, the run is also registered in the
    catalog: ``rating_lines_checked`` (partitioned by the verdict) and the
    views ``ratings_typed`` (accepted rows only) and ``rating_quarantine``.
    """
    typed = parse_lines(data_lines(lines), L.RATINGS, HIVE, keep=("file_name", "line_no", "line"))
    judged = with_reason(typed).select(
        *TYPED,
        F.when(F.col("reason").isNotNull(), F.expr(drop_trailing_cr("line"))).alias("line"),
        "reason",
    )
    folder = f"{out_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    for accepted, side in (("true", F.col("reason").isNull()), ("false", F.col("reason").isNotNull())):
        judged.where(side).write.mode("errorifexists").parquet(f"{folder}/accepted={accepted}")
    if database:
        database = catalog.require_identifier(database, "database")
        catalog.ensure_database(spark, database, f"{out_root.rstrip('/')}/{database}.db")
        _register(spark, database, folder)
    return folder


def _register(spark: SparkSession, database: str, folder: str) -> None:
    checked = catalog.qualified(database, "rating_lines_checked")
    catalog.drop_table(spark, database, "ratings_typed")
    catalog.drop_table(spark, database, "rating_quarantine")
    catalog.drop_table(spark, database, "rating_lines_checked")
    spark.sql(
        f"CREATE TABLE {checked} (file_name STRING, line_no INT, user_id INT, movie_id INT, rating INT, "
        f"rated_at BIGINT, line STRING, reason STRING, accepted BOOLEAN) USING parquet "
        f"PARTITIONED BY (accepted) LOCATION {literal(folder)}"
    )
    spark.sql(f"ALTER TABLE {checked} RECOVER PARTITIONS")
    spark.sql(
        f"CREATE VIEW {catalog.qualified(database, 'ratings_typed')} AS "
        f"SELECT {', '.join(TYPED)} FROM {checked} WHERE accepted"
    )
    spark.sql(
        f"CREATE VIEW {catalog.qualified(database, 'rating_quarantine')} AS "
        f"SELECT file_name, line_no, line, reason FROM {checked} WHERE NOT accepted"
    )


def accepted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating rows whose four values are all present."""
    return spark.read.parquet(folder).where(F.col("accepted").cast("boolean")).select(*TYPED)


def rejected_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line, reason`` of the quarantined lines."""
    return spark.read.parquet(folder).where(~F.col("accepted").cast("boolean")).select(
        "file_name", "line_no", "line", "reason"
    )
