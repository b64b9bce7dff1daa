"""Alignment of two tokenizers: groups, links and counts against a plain reading of every text."""

from __future__ import annotations

import hashlib
import os
import random
import unicodedata
from collections import Counter, defaultdict

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from cinelake.llm import alignment
from cinelake.llm.alignment import ByteTokens, align_texts, count_links
from cinelake.llm.queries import aligned_tokens

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(rows):
    """``doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum`` of every row, token by token."""
    a_side, b_side = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a_side.encode_special_tokens = True
    tokens = ByteTokens(A).vocabulary.tokens
    documents, counts = [], Counter()
    for doc, text in rows:
        whole = b" " + (text or "").encode()
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        b_bytes = [bytes([int(p[3:-1], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_side.id_to_piece(i)) for i in b)]
        if b"".join(b_bytes) != whole:
            a, b, b_bytes = [], [], []
        ends = []
        for parts in ([tokens[i] for i in a], b_bytes):
            at, own = 0, []
            for part in parts:
                at += len(part)
                own.append(at)
            ends.append(own)
        groups = defaultdict(lambda: ([], []))
        shared = sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((a, b)):
            for id, end in zip(ids, ends[side]):
                groups[next(s for s in shared if s >= end)][side].append(id)
        groups = [groups[s] for s in shared]
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        counts.update(set(links))
        documents.append((doc, a, b, groups, links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [
        (doc, len(a), len(b), len(groups), len(links), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups),
         sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links))
        for doc, a, b, groups, links in documents
    ]


def test_groups_and_counts_are_those_of_a_plain_reading(spark):
    # Made up for the test: scripts, white space, marks that one tokenizer changes, and a special token's string.
    texts = [
        None, "", " ", "the film  was\n\nrather  long ", "Éclair 夜の駅 👩‍🚀 ½", "a▁b", "<|endoftext|> <s> x", "unbelievably-long_words",
        "the the the film", "\ta\x00b", "x" + " " * 50 + "y", "x" + " " * 2000 + "\n y", "don't WE'LL",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "the film")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pairs string").repartition(3)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    found = count_links(align_texts(docs, A, B)).select(names).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain(rows)))


def test_words_encode_as_whole_texts_do():
    plain_a, ours = Tokenizer.from_file(A), ByteTokens(A)
    plain_a.encode_special_tokens = True
    # Characters that Unicode added lately are letters to one library and not yet to the other.
    known = [chr(c) for c in range(0x3100) if unicodedata.category(chr(c)) != "Cn"]
    texts = [f"a{c}1 {c}  .{c}'s" for c in known]
    assert ours.encode(texts) == [e.ids for e in plain_a.encode_batch([" " + t for t in texts], add_special_tokens=False)]


def test_each_word_is_tokenised_once(monkeypatch):
    alignment.load.cache_clear()
    asked, encode = [], alignment.PieceTokens.encode
    monkeypatch.setattr(alignment.PieceTokens, "encode", lambda self, texts: asked.extend(texts) or encode(self, texts))
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["a film of a year " * 50 + "end", "of a film"], "part": [0, 0]})
    for _ in range(2):
        assert sum(b.num_rows for b in alignment._align(A, B)([texts])) == 2
    assert sorted(asked) == ["a", "end", "film", "of", "year"]


def test_windows_have_the_tokens_of_the_whole_text():
    signs = random.Random(5)
    # Made up for the test: words, marks and many kinds of white space in any order.
    letters = ["a", "B", "é", " ", " ", " ", "\n", "\t", "\x1d", "\x85", "\u3000", "1", ".", "'s", "\u0301", "\ufb01", "\ud55c"]
    texts = ["".join(signs.choices(letters, k=40)) for _ in range(2000)]
    a, b = ByteTokens(A), alignment.PieceTokens(B)
    for side in (a, b):
        for text, whole in zip(texts, side.encode(texts)):
            assert [i for ids in side.encode(b.windows(text)) for i in ids] == whole


def test_blocks_of_one_task_share_what_they_remember(spark):
    # A text of its own block each, in one task.
    rows = [(i, f"film number {i} was seen " * 200_000) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = count_links(align_texts(docs, A, B)).drop("groups").collect()
    assert len(found) == 3 and all(r.count_sum > 2 * r.n_links > 0 for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(align_texts(docs, A, B)).count() == 0


def test_query_over_a_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("length(text) < 3000").select("doc_id", "text")
    expected = {r[0]: r for r in plain([tuple(r) for r in docs.collect()])}
    for r in aligned_tokens(spark, f"{data_root}/sf0.001").collect():
        if r.doc_id in expected:
            _, n_a, n_b, n_groups, n_links, groups, _, _ = expected[r.doc_id]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, n_groups, n_links)
            assert r.groups_sha256 == hashlib.sha256(groups.encode()).hexdigest() and r.count_sum >= r.n_links >= r.n_best
