"""Word scores against a plain count, and what the mixing model learns."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinelake.llm import scoring


def test_word_scores_equal_a_plain_count(spark, data_root, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", 500)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.union(spark.createDataFrame([(9001, None, "x"), (9002, "", "x"), (9002, "", "x"), (9005, "NEW word\t", "x")], docs.schema))
    rows = [(r.doc_id, [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None]) for r in docs.collect()]
    counts = Counter(w for d, words in rows if d % 5 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in scoring.score_texts(docs.withColumn("row", F.lit(1)), F.col("doc_id") % 5 != 0).collect()}
    for doc, words in rows:
        r = found[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))
    held = [found[d] for d, words in rows if d % 5 == 0 and len(words) > 100]
    assert all(r.score < 0 for r in found.values()) and sum(r.bits_per_byte for r in held) / len(held) < 3.5


def test_texts_do_not_change_each_others_score(spark):
    learned = [(i, f"a small text number {i % 7} of many") for i in range(50)]
    asked = [(100, "a small"), (101, "text"), (102, ""), (103, "é\x00 unheard"), (104, "number of many " * 3000)]
    kind = "doc_id long, text string"

    def scores(rows):
        found = scoring.score_texts(spark.createDataFrame(learned + rows, kind), F.col("doc_id") < 100).collect()
        return {r.doc_id: r.score for r in found if r.doc_id >= 100}

    together = scores(asked)
    assert scores(asked[:1]) | scores(asked[3:4]) == pytest.approx({i: together[i] for i in (100, 103)})
    # A text that goes on alike is learned while it is read.
    assert together[104] / 9000 > together[100] / 3 and together[103] < together[100]


def test_held_out_texts_of_known_words_are_likelier_than_by_word_frequency(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = scoring.score_texts(docs, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0 AND n_tokens > 30 AND n_known = n_tokens").collect()
    assert len(found) > 10
    assert sum(r.score > r.base_score for r in found) > 0.7 * len(found)
    assert sum(r.score for r in found) > 0.85 * sum(r.base_score for r in found)


def test_opinions_are_the_log_odds_of_the_counts():
    counts = np.array([0, 5, 3 << 16 | 1, 20 << 16 | 20], np.uint32)
    odds = [0, math.log(0.4 / 5.4), math.log(3.4 / 1.4), 0]
    found = scoring.opinions(counts, False)
    assert found == pytest.approx(odds, abs=1e-5) and (found.view(np.uint32) & 3).tolist() == [0, 2, 2, 3]
    # A slot's number for a 0, then for a 1, each without the bit's own count.
    seen = scoring.opinions(counts, True).reshape(4, 2)
    assert seen[2] == pytest.approx([math.log(3.4 / 0.4), math.log(2.4 / 1.4)], abs=1e-5)


def test_words_are_found_by_hash():
    # Hashes at both ends of the range, and many that begin alike.
    words = np.unique(np.concatenate([np.arange(-50, 50) * 7, [-(1 << 63), (1 << 63) - 1], np.arange(1, 40) << 57]))
    vocabulary = scoring.Vocabulary.of(words[::-1], np.arange(1, len(words) + 1))
    ranks, counts = vocabulary.find(np.concatenate([words, words[1:-1] + 1]))
    assert counts[: len(words)].tolist() == list(range(len(words), 0, -1)) and ranks[0] == 1
    assert not counts[len(words) :].any() and not ranks[len(words) :].any()


def test_bits_are_looked_up_in_text_order():
    found, codes, first = scoring.tokens(pa.array(["Some words unheard", None, "words some words"]))
    ranks = np.where(codes == codes[0], 0, 1 + codes % 5000)
    units, _ = scoring.find_units(found, ranks, first, 4)
    opinions = scoring.look_up(units, np.ones(scoring.WORDS_AT + 4 * scoring.PART, np.float32), False)
    spelled = f"{scoring.SPELLED:05b}" + "".join(f"{b:08b}" for b in b"some ")
    expected = "".join(f"{r.bit_length() - 1:05b}" + f"{r:b}"[1:] if r else spelled for r in ranks.tolist())
    assert "".join(map(str, opinions[0].view(np.int32) & 1)) == expected
    assert all(len(o) == len(expected) and np.allclose(o, 1) for o in opinions)


def test_long_texts_are_scored_in_turns(monkeypatch):
    text = pa.array(["some words that come again " * 400, None, "short"])
    found, codes, first = scoring.tokens(text)
    ranks = np.where(codes == codes[0], 0, 1 + codes % 50)
    units, first = scoring.find_units(found, ranks, first, 1)
    table = np.zeros(scoring.WORDS_AT + scoring.PART, np.uint32)
    table[::3] = 5
    whole, _ = scoring.Mixer.start().follow(units, first, table, False)
    monkeypatch.setattr(scoring, "TURN", 700)
    assert scoring.Mixer.start().follow(units, first, table, False)[0] == pytest.approx(whole, rel=0.05)


def test_no_training_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in scoring.score_texts(docs, F.lit(False)).collect()}
    assert found == {1: (3, 0, 0), 2: (1, 0, 0)}
    assert scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
