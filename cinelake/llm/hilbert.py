"""Shards of a table cut along a Hilbert curve over several columns.

Rows near each other on the curve are near in every column, so each shard, and
each file in it, spans a small range of all of them, and readers can skip most
files whichever column they filter on. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from cinelake.llm.order import running_totals

BITS = 4


def curve_index(cell: str, dims: int, bits: int = BITS) -> Column:
    """Position on the Hilbert curve of ``cell``, an SQL array of ``dims`` ints below ``2 ** bits``."""

    def then(value: str, body: str) -> str:
        # Names a value x, so that it is computed once.
        return f"transform(array({value}), x -> {body})[0]"

    # Step k looks at one bit of one axis, from the highest bit down.
    axis, low = f"(k % {dims})", f"(shiftleft(1, {bits - 1} - k div {dims}) - 1)"
    # A set bit flips the lower bits of the first axis; a clear one swaps them with this axis.
    turned = f"""aggregate(slice(sequence(0, {bits * dims}), 1, {(bits - 1) * dims}), {cell}, (x, k) ->
        transform(x, (v, j) -> CASE
            WHEN (x[{axis}] & ({low} + 1)) != 0 THEN IF(j = 0, v ^ {low}, v)
            WHEN j = 0 OR j = {axis} THEN v ^ ((x[0] ^ x[{axis}]) & {low})
            ELSE v END))"""
    # Gray code: each axis takes in those before it, then the last one corrects them all.
    grey = then(turned, "transform(x, (v, j) -> aggregate(slice(x, 1, j + 1), 0, (a, b) -> a ^ b))")
    fixed = then(grey, f"""transform(x, v -> aggregate(slice(sequence(0, {bits}), 2, {bits - 1}), v, (t, b) ->
        IF((x[{dims - 1}] & shiftleft(1, b)) != 0, t ^ (shiftleft(1, b) - 1), t)))""")
    # One number from the axes' bits, highest first.
    return F.expr(then(fixed, f"""aggregate(sequence(0, {bits * dims - 1}), 0L, (h, k) ->
        shiftleft(h, 1) | (shiftright(x[{axis}], {bits - 1} - k div {dims}) & 1))"""))


def range_ends(docs: DataFrame, name: str) -> list:
    """The last value of each of ``2 ** BITS`` ranges with about equal row counts; a frequent value may end several."""
    parts = 2**BITS
    if not isinstance(docs.schema[name].dataType, StringType):
        steps = [(i + 1) / parts for i in range(parts - 1)]
        return sorted(set(docs.agg(F.percentile_approx(F.col(name).cast("double"), steps, 10000)).first()[0] or []))
    # Texts that begin alike differ too: whole values are sorted, and their rows counted up.
    values = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("held"))
    values = running_totals(values, ["value"], "held")
    ends = values.where(F.expr(f"(before + held) * {parts} div value_total > before * {parts} div value_total"))
    return sorted(r["value"] for r in ends.select("value").collect())


def hilbert_order(docs: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` runs of a Hilbert curve over ``dimensions``.

    The row counts of two shards differ by one at most. ``docs`` needs ``doc_id``
    and ``text``. Each dimension (text, number, date as number) is cut into 16
    ranges of about equal row counts; a null comes first. Rows of one cell are in
    the order of their doc_id hash, so one frequent value is dealt to many tasks.

    Returns ``doc_id, size`` (bytes of the text plus one), ``text_crc32, curve`` (the
    index), ``shard`` and ``slot``, the place in the shard from 0. A null text has no
    bytes. Repeated rows and null ids each take a slot of their own.
    """
    cell = []
    for name in dimensions:
        value = F.col(name) if isinstance(docs.schema[name].dataType, StringType) else F.col(name).cast("double")
        ends = range_ends(docs, name)[: 2**BITS - 1]
        cell.append(sum((F.coalesce(value > end, F.lit(False)).cast("int") for end in ends), F.lit(0)))
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.array(*cell).alias("cell"),
    )
    rows = rows.withColumn("curve", curve_index("cell", len(dimensions))).drop("cell")
    rows = rows.withColumn("spread", F.xxhash64("doc_id"))
    placed = running_totals(rows, ["curve", "spread", "doc_id"], "size")
    # The first shards take one row more when the count does not divide evenly.
    each, more = F.expr(f"rows_total div {shards}"), F.col("rows_total") % shards
    placed = placed.withColumn("each", each).withColumn("more", more).withColumn("cut", F.expr("more * (each + 1)"))
    shard = F.expr("IF(place < cut, place div (each + 1), more + (place - cut) div each)")
    slot = F.expr("IF(place < cut, place % (each + 1), (place - cut) % each)")
    return placed.select(
        "doc_id", "size", "text_crc32", "curve", shard.cast("int").alias("shard"), slot.cast("long").alias("slot")
    )


def write_shards(docs: DataFrame, order: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet under ``path``, a folder per shard, in curve order within every file."""
    placed = docs.join(order.select("doc_id", "shard", "slot"), "doc_id")
    placed = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(path)
