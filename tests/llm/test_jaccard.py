"""Similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import jaccard
from cinelake.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
    return frozenset(runs or ({tuple(words)} if words else ()))


def all_pairs(rows: list, size: int, share: tuple[int, int]) -> set:
    sets = {doc: shingles(text, size) for doc, text in rows}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {(doc, len(sets[doc]), group[doc]) for doc in sets}


def made_up_texts(seed: int) -> list:
    """Random texts, near copies of them, one passage in many texts, and odd rows."""
    pick = random.Random(seed)
    words = ["w%d" % i for i in range(400)] + ["Été", "A", "a b"]
    passage = pick.choices(words, k=30)
    rows = []
    for size in [1, 2, 3, 4, 8, 11, 12, 14, 20, 25, 40, 80, 200] * 3:
        base = pick.choices(words, k=size)
        for _ in range(pick.randint(1, 5)):
            copy = list(base)
            for _ in range(pick.randint(0, 1 + size // 60)):
                copy[pick.choice([0, -1, pick.randrange(size)])] = pick.choice(words)
            rows.append(" ".join(copy) if pick.random() < 0.8 else "\n".join(copy).upper().replace("É", "É"))
    rows += [" ".join(pick.choices(words, k=12) + passage) for _ in range(15)]
    rows += [None, "", "  \t\n", "x", "X", "x", None, "word " * 3000]
    pick.shuffle(rows)
    return list(enumerate(rows, 5))


@pytest.mark.parametrize("size,share", [(3, (9, 10)), (5, (4, 5)), (1, (4, 5))])
def test_groups_equal_a_comparison_of_all_pairs(spark, size, share):
    rows = made_up_texts(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash"))
    found = {tuple(r) for r in jaccard.similar_texts(docs, size, share).collect()}
    assert found == all_pairs(rows, size, share)


def test_blocks_of_a_gathering_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TASK_SHINGLES", 2000)
    monkeypatch.setattr(jaccard, "TASK_SETS", 7)
    pick = random.Random(1)
    base = pick.choices(["v%d" % i for i in range(300)], k=150)
    rows = []
    for doc in range(60):
        copy = list(base)
        for _ in range(3):
            copy[pick.randrange(150)] = "edit%d" % pick.randrange(1000)
        rows.append((doc, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r) for r in jaccard.similar_texts(docs, 3, (9, 10)).collect()}
    assert found == all_pairs(rows, 3, (9, 10))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert jaccard.similar_texts(docs).count() == 0


def test_small_limit_follows_the_sizes():
    assert jaccard.small_limit({9: 100}, (9, 10)) >= 9
    assert jaccard.small_limit({23: 1000}, (9, 10)) < 23


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (100, 101)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_subsets_depend_on_members_alone():
    members = np.arange(12, dtype=np.uint64)
    keys = dict((k, n) for n, k in jaccard.subsets(members, 11))
    assert len(keys) == 13 and set(dict((k, n) for n, k in jaccard.subsets(members[1:], 11))) <= set(keys)


def test_sketches_rule_out_no_similar_pair():
    draw = np.random.default_rng(3)
    sets = []
    for size in (20, 250, 255, 258, 500, 520, 2000):
        base = draw.integers(0, 1 << 60, size, dtype=np.uint64)
        sets += [np.unique(np.concatenate([base[cut:], draw.integers(0, 1 << 60, cut, dtype=np.uint64)])) for cut in (0, 1, size // 30, size // 9)]
    a, b = jaccard.plausible(np.array([len(s) for s in sets]), [jaccard.sketch(s) for s in sets], (9, 10))
    found = {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())}
    similar = {(i, j) for j, y in enumerate(sets) for i, x in enumerate(sets[:j])
               if 10 * len(np.intersect1d(x, y)) >= 9 * len(np.union1d(x, y))}
    assert similar <= found and len(found) < len(similar) + 8
