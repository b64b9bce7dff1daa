"""Packing: every token in its place once, within all limits."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from cinelake.llm.packing import pack_texts, word_ids


def path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def check(rows, packed, limits, prompts=None):
    tokenizer = Tokenizer.from_file(path())
    whole, room = defaultdict(dict), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length
        whole[r.doc_id][r.start] = ids
        room[r.sequence_id].append(r)
    for doc, text in rows:
        before = tokenizer.encode((prompts or {}).get(doc) or "", add_special_tokens=False).ids
        expected = before + tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [i for _, ids in sorted(whole[doc].items()) for i in ids] == expected
        at = 0
        for start, ids in sorted(whole[doc].items()):
            assert start == at
            at += len(ids)
    for pieces in room.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= limits[0] and len(pieces) <= limits[1]
    return room


def test_documents_round_trip_with_little_padding(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").coalesce(1)
    packed = pack_texts(docs, path()).collect()
    room = check([(r.doc_id, r.text) for r in docs.collect()], packed, (2048, 64))
    assert sum(r.length for r in packed) > 0.97 * 2048 * len(room)


def test_all_limits_hold_for_prompts_and_odd_rows(spark):
    rows = [(i, "answer number %d " % i * (i % 13)) for i in range(90)] + [(100, None), (101, ""), (102, "long " * 999)]
    prompts = {i: "a question " * (i % 7) for i, _ in rows[:-2]}
    docs = spark.createDataFrame([(i, t, prompts.get(i), 5) for i, t in rows], "doc_id long, text string, ask string, ids long")
    packed = pack_texts(docs.coalesce(2), path(), length=64, segments=3, loss=40, prompt="ask").collect()
    room = check(rows, packed, (64, 3), prompts)
    asked = {i: len(Tokenizer.from_file(path()).encode(p or "").ids) for i, p in prompts.items()}
    for pieces in room.values():
        assert sum(max(0, r.start + r.length - max(r.start, asked.get(r.doc_id, 0))) for r in pieces) <= 40
    twice = pack_texts(docs.limit(1).union(docs.limit(1)), path()).collect()
    assert Counter(r.doc_id for r in twice) == {0: 2} and pack_texts(docs.limit(0), path()).count() == 0


def test_known_words_change_no_ids():
    texts = ["İx Σας é² ½ don't WE'LL <|endoftext|>a x\x1cy\x85z _a_b 12ab", "é ÀÉ ǅ ﬁ", "!'s 'S ''re", "夜の駅 12 ٣"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        known, plain = word_ids(path(name)), Tokenizer.from_file(path(name))
        for text in texts * 2:
            ids = plain.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(known.text(text), "<u4").tolist() == ids
