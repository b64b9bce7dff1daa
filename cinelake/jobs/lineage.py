"""A genre report that knows which rating files each of its lines rests on.

What a file adds to a title is a few sums. They are stored once per delivered file and title, and a list
of files says which of them are in force. Withdrawing a file takes it off the list and adds up
the report anew from the sums, without reading any rating. The list is replaced last, so a
run that stops is made up for by running it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cinelake.functions.titles import title_year
from cinelake.operators.genre import KEY, film_copies, films_matching
from cinelake.sinks import catalog

SUMS = ["stars", "rated", "pairs"]


def file_sums(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """``title_key, file_name`` and what the file's ratings of the title add up to: ``stars, rated, pairs``."""
    totals = ratings.where("movie_id IS NOT NULL").groupBy("movie_id", "file_name").agg(
        F.sum("rating").alias("stars"), F.count("rating").alias("rated"), F.count("*").alias("pairs")
    )
    pairs = film_copies(films).join(totals, "movie_id")
    return pairs.groupBy(KEY, "file_name").agg(*[F.sum(F.col(c) * F.col("copies")).alias(c) for c in SUMS])


def deliver_files(
    spark: SparkSession, store_root: str, database: str, table: str, films: DataFrame, ratings: DataFrame, genre: str = "Sci-Fi"
) -> DataFrame:
    """Add the rating files of ``ratings`` to the stored report ``database.table``; return the report.

    ``ratings`` are typed rows with their ``file_name``, ``films`` typed film rows. Files in force already are left
    out, so a file counts once however often it is delivered; a withdrawn one counts again.
    """
    database, table = catalog.require_identifier(database, "database"), catalog.require_report_name(table)
    folder = f"{store_root.rstrip('/')}/{database}.db"
    for name in (table, f"{table}_files"):
        catalog.require_definition(spark, database, name, f"traced report: {name}")
    catalog.ensure_database(spark, database, folder)
    # The letter in front keeps Spark from reading the folder name as a number.
    delivery = f"d{uuid.uuid4().hex}"
    files = ratings.select("file_name", F.lit(delivery).alias("delivery")).distinct()
    if catalog.table_exists(spark, database, f"{table}_files"):
        known = catalog.read_table(spark, database, f"{table}_files")
        files = files.join(known, "file_name", "left_anti")
        if files.isEmpty():
            return catalog.read_table(spark, database, table)
        ratings = ratings.join(known, "file_name", "left_anti")
        files = files.unionByName(known)
    # Sums of a delivery that is in no list, left by a run that stopped, are never read.
    file_sums(films_matching(films, genre), ratings).write.parquet(f"{_sums_folder(folder, table)}/delivery={delivery}")
    return _rebuild(spark, database, table, folder, files)


def withdraw_files(spark: SparkSession, store_root: str, database: str, table: str, names: Sequence[str]) -> DataFrame:
    """Take the named rating files out of the stored report; return it. Files not in force change nothing."""
    folder = f"{store_root.rstrip('/')}/{database}.db"
    known = catalog.read_table(spark, database, f"{table}_files")
    named = F.col("file_name").isin(list(names))
    if known.where(named).isEmpty():
        return catalog.read_table(spark, database, table)
    return _rebuild(spark, database, table, folder, known.where(~named))


def line_sources(spark: SparkSession, store_root: str, database: str, table: str) -> DataFrame:
    """Each report line's rating files: ``title, file_name, pairs`` and ``avrating_without``, the line's average without the file."""
    sums = _sums_in_force(spark, f"{store_root.rstrip('/')}/{database}.db", table, catalog.read_table(spark, database, f"{table}_files"))
    title = Window.partitionBy(KEY)
    without = F.try_divide(F.sum("stars").over(title) - F.coalesce("stars", F.lit(0)), F.sum("rated").over(title) - F.col("rated"))
    return sums.select(F.col(KEY).alias("title"), "file_name", "pairs", without.cast("double").alias("avrating_without"))


def _sums_folder(folder: str, table: str) -> str:
    return f"{folder}/{table}_sums"


def _sums_in_force(spark: SparkSession, folder: str, table: str, files: DataFrame) -> DataFrame:
    sums = spark.read.option("basePath", _sums_folder(folder, table)).parquet(_sums_folder(folder, table))
    return sums.join(files, ["file_name", "delivery"], "left_semi")


def _rebuild(spark: SparkSession, database: str, table: str, folder: str, files: DataFrame) -> DataFrame:
    sums = _sums_in_force(spark, folder, table, files).groupBy(KEY).agg(F.sum("stars").alias("stars"), F.sum("rated").alias("rated"))
    report = sums.select(
        F.col(KEY).alias("title"), title_year(KEY).alias("year"), F.try_divide("stars", "rated").cast("double").alias("avrating")
    )
    catalog.replace_table(spark, report, database, table, folder, f"traced report: {table}")
    catalog.replace_table(spark, files, database, f"{table}_files", folder, f"traced report: {table}_files")
    return catalog.read_table(spark, database, table)
