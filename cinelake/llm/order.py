"""Positions and running totals over a whole sorted table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, functions as F

from cinelake.session import materialize


def range_sorted(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Sorted over all partitions: each holds later rows than the one before."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def stored_order(rows: DataFrame) -> DataFrame:
    """Rows read from Parquet files in the order they were written in.

    Spark deals files to tasks by their length, so a plain read loses the order.
    """
    # Names count up, and a longer number is a later one.
    name = F.col("_metadata.file_name")
    placed = rows.select("*", F.length(name).alias("_digits"), name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return range_sorted(placed, "_digits", "_file", "_row").select(rows.columns)


def with_row_key(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a unique number in the column ``name``, as ids may repeat or be null.

    Rows read straight from Parquet files are known by their file and their place in it, so no copy
    of them is stored. Others are stored first: a task run again could number them anew.
    """
    try:
        placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return materialize(rows.sparkSession, rows.withColumn(name, F.monotonically_increasing_id()), "rows")
    files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long"))
    # One row for each file, however many rows those hold.
    placed = placed.join(F.broadcast(files), "_file")
    return placed.select(*[F.col(f"`{c}`") for c in rows.columns], (F.shiftleft("_number", 40) + F.col("_row")).alias(name))


def running_totals(rows: DataFrame, order: list[str], value: str) -> DataFrame:
    """Adds ``place`` (0 for the first row in ``order``), ``before`` (the sum of ``value``
    over all earlier rows) and the overall ``rows_total`` and ``value_total``.

    The table is range-sorted over all tasks and written once, so a lost executor
    cannot change an order already used. Only one row per sorted partition is
    ever added up in a single task. ``order`` should end in a unique column, so
    that equal values can be dealt to several tasks.
    """
    placed = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", 33))
    )
    placed = materialize(rows.sparkSession, placed, "sorted")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum(value).alias("_value"))
    parts = parts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_value").over(earlier), F.lit(0)).alias("_value_before"),
        F.sum("_rows").over(Window.partitionBy()).alias("rows_total"),
        F.sum("_value").over(Window.partitionBy()).alias("value_total"),
    )
    inside = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(parts, "_part")
        .withColumn("place", F.col("_rows_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
        .withColumn("before", F.col("_value_before") + F.col("_inside"))
        .drop("_at", "_part", "_inside", "_rows_before", "_value_before")
    )
