"""Exact copies against grouping by text, and the filter's own laws."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from cinelake.llm.copies import CountingQuotientFilter, add_up, find_copies, merge


def test_filters_merge_without_loss():
    draw = np.random.default_rng(5)
    parts = [draw.integers(0, 1 << 54, 300, dtype=np.uint64) >> np.uint64(s) for s in (0, 0, 40, 50)] * 2
    filters = [CountingQuotientFilter.build(*add_up(p, np.ones(len(p), np.int64))) for p in parts]
    keys, counts = merge(filters).contents()
    expected = np.unique(np.concatenate(parts), return_counts=True)
    assert (keys == expected[0]).all() and (counts == expected[1]).all()


def test_groups_equal_grouping_by_text(spark):
    texts = ["a", "A", "a ", None, "", "é", "é", "x" * 200_000]
    rows = [(i, texts[i * i % 8 if i % 3 else 0]) for i in range(300)] + [(1000, "alone"), (-5, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS keep_id")
    groups: dict = {}
    for doc, text in rows:
        groups.setdefault(text or "", []).append(doc)
    found = {tuple(r) for r in find_copies(docs.repartition(7)).collect()}
    expected = {
        (d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g
    }
    assert found == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "t"), (1, "t"), (None, "t"), (None, "u")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in find_copies(docs).collect())
    assert found == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert find_copies(docs.where(F.lit(False))).count() == 0
