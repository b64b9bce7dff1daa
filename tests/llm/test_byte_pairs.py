"""Byte-level BPE: the ids the tokenizer library gives, and the text back from them."""

from __future__ import annotations

import os

import pytest
import tiktoken

from cinelake.llm.byte_pairs import WORD, decode_ids, encode_texts, read_ranks
from cinelake.llm.queries import byte_pair_ids


def path(name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain(name: str = "byte_bpe_50k.tiktoken"):
    return tiktoken.Encoding("plain", pat_str=WORD, mergeable_ranks=read_ranks(path(name)), special_tokens={})


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark):
    # Made up for the test: odd white space, scripts, a special token's string and very long words.
    texts = [
        None, "", " ", "  two  spaces \n\n\t x ", "don't WE'LL 's", "<|endoftext|> a\x00b\x1c", "Été 夜の駅 👩‍🚀 ½", "a" * 50_000,
        "again and again " * 3000, "again", "x" + " " * 5000,
    ]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"):
        found = decode_ids(encode_texts(docs, path(name)), path(name)).collect()
        assert len(found) == len(rows)
        expected = sorted((str(i), plain(name).encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
        assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in found) == expected


def test_a_million_spaces_and_empty_tables(spark):
    text = "a" + " " * 1_000_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = decode_ids(encode_texts(docs, path()), path()).collect()
    assert bytes(row.decoded).decode() == text
    assert encode_texts(docs.limit(0), path()).count() == 0


def test_unknown_ids_fail(spark):
    odd = spark.createDataFrame([(1, [5, None])], "doc_id long, ids array<int>")
    with pytest.raises(Exception, match="has no token"):
        decode_ids(odd, path()).collect()


def test_query_over_a_table_agrees_with_the_library(spark, data_root):
    import hashlib

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    found = byte_pair_ids(spark, f"{data_root}/sf0.001").collect()
    assert len(found) == len(texts)
    for r in found:
        ids = plain().encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
