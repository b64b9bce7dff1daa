"""The mix against targets filled step by step, and the inverted schedule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelake.llm.mixing import due_time, mix_sources, mixed_documents


def filled(sizes: dict, weights: list, most: int) -> dict:
    """Share out by weight, stop the full ones, and share what is over again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        open_names = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[o] for o in open_names) for s in open_names}
        over = {s: float(most * sizes[s]) for s in open_names if share[s] > most * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def made_rows() -> list:
    names = ["b", "a", None, "é", "z", "aa"]
    rows = [(i, names[i % 6] if i % 4 else "hot", " ".join(["w"] * (i * 7 % 40))) for i in range(400)]
    return rows + [(1000, "tiny", "one  two\n"), (1001, "blank", " "), (1002, "blank", None)]


def test_taken_words_meet_the_targets(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS rank", "2 AS size")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    source = {d: s for d, s, _ in rows}
    sizes: dict = {}
    for d, s, t in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    targets = filled(sizes, [5, 2, 1], 3)
    for name, target in targets.items():
        mine = [r for r in found if source[r.doc_id] == name]
        assert {r.source_size for r in mine} == {sizes[name]}
        assert all(r.target == pytest.approx(target) for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= 1
    assert all(0 <= r.taken <= 3 * r.size and len(r.due) == (-(-r.taken // r.size) if r.taken else 0) for r in found)
    assert sorted(found) == sorted(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_documents_follow_the_mix(spark):
    docs = spark.createDataFrame(made_rows(), "doc_id long, source string, text string")
    mix = mix_sources(docs)
    taken = {r.doc_id: r.taken for r in mix.collect() if r.taken}
    words: dict = {}
    for r in mixed_documents(docs, mix).collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == taken


@pytest.mark.parametrize("schedule", [(1.0, 1.0), (3.0, 2.0, 1.0), (1.0, 4.0, 0.5, 2.0)])
def test_due_time_inverts_the_integral(spark, schedule):
    rows = spark.range(101).select((F.col("id") / 100).alias("share"))
    found = [tuple(r) for r in rows.select("share", due_time(F.col("share"), schedule)).collect()]
    width, parts = 1 / (len(schedule) - 1), 20_000

    def wanted(time: float) -> float:
        def level(t: float) -> float:
            i = min(int(t / width), len(schedule) - 2)
            return schedule[i] + (schedule[i + 1] - schedule[i]) * (t / width - i)

        return sum(level((i + 0.5) * time / parts) for i in range(parts)) * time / parts

    for share, time in found[::10]:
        assert wanted(time) / wanted(1.0) == pytest.approx(share, abs=1e-4)
