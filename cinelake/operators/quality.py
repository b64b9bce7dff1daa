"""Sort typed rating rows into accepted and rejected ones.

The verdict is a column computed next to the typed values in the same
projection, so accepted and rejected rows come from one scan and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cinelake.functions.text import drop_trailing_cr

# Typed rating fields, in the order a rejected line is blamed on them.
CHECKED_FIELDS = ("user_id", "movie_id", "rating", "rated_at")


def first_null_field(fields: tuple[str, ...] = CHECKED_FIELDS) -> Column:
    """Name of the first of ``fields`` that is NULL, else NULL."""
    reason = F.lit(None).cast("string")
    for name in reversed(fields):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return reason


def with_reason(typed: DataFrame) -> DataFrame:
    """Add ``reason``: the first NULL typed field, NULL when every field typed."""
    return typed.withColumn("reason", first_null_field())


def rejected_lines(typed: DataFrame) -> DataFrame:
    """``file_name, line_no, line, reason`` of rows whose fields did not all type.

    ``typed`` holds typed rating rows with their raw ``line``. Only NULLs are
    judged: values out of range and films missing from the catalogue pass.
    """
    return (
        with_reason(typed)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", F.expr(drop_trailing_cr("line")).alias("line"), "reason")
    )
