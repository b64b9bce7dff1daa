"""Curve order and shard sizes."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelake.llm.hilbert import curve_index, hilbert_order, write_shards


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2), (3, 4), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(spark, dims, bits):
    side = 2**bits
    cells = spark.range(side**dims).select(
        F.array(*[(F.expr(f"id div {side**i}") % side).cast("int") for i in range(dims)]).alias("cell")
    )
    found = sorted(cells.select(curve_index("cell", dims, bits).alias("at"), "cell").collect())
    assert [r["at"] for r in found] == list(range(side**dims))
    steps = [sum(abs(x - y) for x, y in zip(a["cell"], b["cell"])) for a, b in zip(found, found[1:])]
    assert set(steps) == {1}


def test_shards_are_gapless_and_even(spark, scratch_dir):
    rows = [(i if i != 7 else None, None if i % 9 == 0 else "é" * (i % 50), "hot" if i % 3 else f"s{i}", i % 50) for i in range(103)]
    rows += [rows[5]] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").withColumn("shard", F.lit("clash"))
    found = hilbert_order(docs, ["source", "size"], 16).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(16)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {6, 7}
    facts = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, *_ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == facts
    order = sorted(found, key=lambda r: (r.shard, r.slot))
    assert [r.curve for r in order] == sorted(r.curve for r in found)
    assert hilbert_order(docs.limit(0), ["source"], 4).count() == 0


def test_texts_that_begin_alike_are_told_apart(spark):
    docs = spark.range(320).selectExpr("id AS doc_id", "'t' AS text", "concat('https://site', char(97 + id % 16)) AS source")
    found = hilbert_order(docs, ["source"], 16).collect()
    assert {(r.doc_id % 16, r.shard) for r in found} == {(i, i) for i in range(16)}


def test_written_shards_hold_every_row_in_order(spark, scratch_dir):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.hex("id").alias("text"), (F.col("id") % 7).alias("n"))
    order = hilbert_order(docs, ["n", "text"], 4)
    write_shards(docs, order, f"{scratch_dir}/shards")
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert back.groupBy("shard").count().where("count = 50").count() == 4 and back.select("doc_id").distinct().count() == 200
