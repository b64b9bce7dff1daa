"""Align the tokens that two tokenizers make of the same texts.

Both begin a token at every single space between two words, whatever stands around it, so a text is
cut there into windows. Windows repeat much more than texts do, so each is tokenised and
aligned once and remembered. How many documents link two tokens is counted over the
whole corpus: blocks of documents send each pair once, so a frequent pair crowds no task.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from cinelake.llm.byte_pairs import WORD
from cinelake.llm.grouped import runs
from cinelake.llm.words import pieces
from cinelake.session import materialize

# Bytes of text that a task aligns at a time, and how many such pieces make a block.
PIECE = 1 << 20
PIECES = 8
# Windows that a Python process remembers at most, and the links in them.
REMEMBERED = 200_000
LINKS = 4_000_000
# A space that no token of either tokenizer has after another character.
BETWEEN = re.compile(r"(?<=\S) (?=\S)")


class Vocabulary:
    """The bytes of every token, and how many these are."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.size = np.array([len(tokens.get(id, b"")) for id in range(max(tokens) + 1)])


class ByteTokens:
    """Token ids of texts, by a byte-level BPE tokenizer in the JSON format of ``tokenizers``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        # The format writes bytes as letters: printable ones as themselves, others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["id"] for t in settings["added_tokens"]}
        vocabulary = settings["model"]["vocab"]
        merged = [vocabulary[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in settings["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids must follow the order of its merges")
        ranks = {bytes(map(byte.__getitem__, t)): id for t, id in vocabulary.items() if id not in special}
        self.vocabulary = Vocabulary({id: token for token, id in ranks.items()})
        self.of_text, self.of_word = (
            tiktoken.Encoding("tokens", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for p in (WORD, r"[\s\S]+")
        )
        self.words_of, self.gap = regex.compile(WORD).findall, regex.compile(r"\s{1000}").search

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text with a space before it."""
        # The library can't cut very long white space itself: it runs out of stack.
        return [
            [id for word in self.words_of(" " + t) for id in self.of_word(word)] if len(t) > 999 and self.gap(t) else self.of_text(" " + t)
            for t in texts
        ]


class PieceTokens:
    """Token ids of texts by a SentencePiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        named = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        self.vocabulary = Vocabulary(
            {i: bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in named}
        )
        # Most models have no piece that goes on over a space after a word.
        self.keeps_words_apart = not any(re.search(rb"[^ ] ", piece) for piece in self.vocabulary.tokens.values())

    def windows(self, text: str) -> list[str]:
        """The parts of a text that have the same tokens alone as in the text; each but the first follows a space."""
        return BETWEEN.split(text) if self.keeps_words_apart else [text]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Windows(dict):
    """Numbers of aligned windows, each remembered by its text."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        super().__init__()
        self.a, self.b = a, b
        # Ids as they are written before another of the same group, before those of the other side and at the end of a group.
        self.width = max(len(a.vocabulary.size), len(b.vocabulary.size))
        self.names = [f"{id}{mark}" for mark in ",|;" for id in range(self.width)]
        self.start_over()

    def start_over(self) -> None:
        self.clear()
        self.texts: list[str] = []
        self.n_a, self.n_b, self.groups, self.links = (array("q") for _ in range(4))
        self.first = array("q", [0])

    def learn(self, windows: list[str]) -> None:
        """Tokenise and align new windows. One whose bytes the pieces don't keep has no tokens."""
        found, token = [self.a.encode(windows), self.b.encode(windows)], self.b.vocabulary.tokens.__getitem__
        for i, window in enumerate(windows):
            # Byte-level tokens keep every byte; pieces may not.
            if b"".join(map(token, found[1][i])) != b" " + window.encode():
                found[0][i] = found[1][i] = []
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in found)
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(windows)) for side in found)
        a_ends, b_ends = np.cumsum(self.a.vocabulary.size[a]), np.cumsum(self.b.vocabulary.size[b])

        # Groups are the smallest runs of tokens that end at the same byte in both.
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_to, b_to = np.searchsorted(a_ends, ends) + 1, np.searchsorted(b_ends, ends) + 1
        a_size, b_size = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        groups = np.searchsorted(a_to, np.cumsum(n_a), "right")
        size = a_size * b_size
        links = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(links[-1]) - np.repeat(links[:-1], size)
        of_a, of_b = np.divmod(place, np.repeat(b_size, size))
        pairs = a[np.repeat(a_to - a_size, size) + of_a] * self.width + b[np.repeat(b_to - b_size, size) + of_b]

        # Each group's ids of A are written before those of B.
        written = np.empty(len(a) + len(b), np.int64)
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[a_to - 1], b_mark[b_to - 1] = self.width, 2 * self.width
        written[np.arange(len(a)) + np.repeat(b_to - b_size, a_size)] = a + a_mark
        written[np.arange(len(b)) + np.repeat(a_to, b_size)] = b + b_mark
        names = list(map(self.names.__getitem__, written.tolist()))
        cuts = [0, *np.cumsum(n_a + n_b).tolist()]
        self.texts.extend(["".join(names[i:j]) for i, j in zip(cuts, cuts[1:])])
        self.update(zip(windows, range(len(self), len(self) + len(windows))))
        for column, new in (
            (self.n_a, n_a), (self.n_b, n_b), (self.groups, np.diff(groups, prepend=0)),
            (self.first, links[groups] + len(self.links)), (self.links, pairs),
        ):
            column.frombytes(new.astype(np.int64).tobytes())


@lru_cache(maxsize=1)
def load(a: str, b: str) -> Windows:
    """Both tokenizers of this Python process, which outlives a task, with the windows it remembers."""
    return Windows(ByteTokens(a), PieceTokens(b))


def _align(a_path: str, b_path: str) -> Callable:
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load(a_path, b_path)
        for number, piece in enumerate(pieces(batches, limit=PIECE)):
            if len(known) > REMEMBERED or len(known.links) > LINKS:
                known.start_over()
            cut = [known.b.windows(t) if t else [] for t in piece.column("text").to_pylist()]
            known.learn([w for w in dict.fromkeys(chain.from_iterable(cut)) if w not in known])
            windows = np.fromiter(map(known.__getitem__, chain.from_iterable(cut)), np.int64)
            sizes = np.fromiter(map(len, cut), np.int64, len(cut))
            text = np.repeat(np.arange(len(cut)), sizes)
            # A text has all its tokens or none.
            changed = np.zeros(len(cut), bool)
            changed[text[np.array(known.n_b)[windows] == 0]] = True
            windows, sizes = windows[~changed[text]], np.where(changed, 0, sizes)
            bounds = np.concatenate([[0], np.cumsum(sizes)])

            # Each document's different pairs of linked tokens, and how often it links them.
            first = np.array(known.first)
            count = np.diff(first)[windows]
            ends = np.cumsum(count)
            at = np.repeat(first[windows] - ends + count, count) + np.arange(count.sum())
            owner = np.repeat(np.repeat(np.arange(len(cut)), sizes), count)
            linked = np.array(known.links)[at] if len(at) else at
            width = known.width
            every = width * width
            keys, times = np.unique(owner * every + linked, return_counts=True)
            offsets = np.searchsorted(keys, np.arange(len(cut) + 1) * every).astype(np.int32)
            codes = keys % every
            found = [known.texts[w] for w in windows.tolist()]
            n_a, n_b, groups = (np.concatenate([[0], np.cumsum(np.array(n)[windows])])[bounds] for n in (known.n_a, known.n_b, known.groups))
            links = np.concatenate([[0], ends])[bounds]
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"),
                "n_a": np.diff(n_a),
                "n_b": np.diff(n_b),
                "n_groups": np.diff(groups),
                "n_links": np.diff(links),
                "groups": ["".join(found[i:j])[:-1] for i, j in zip(bounds.tolist(), bounds[1:].tolist())],
                "block": np.full(len(cut), (piece.column("part")[0].as_py() << 33) + number // PIECES),
                "pairs": pa.ListArray.from_arrays(offsets, codes // width << 32 | codes % width),
                "times": pa.ListArray.from_arrays(offsets, times.astype(np.int64)),
            })

    return align


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) in every text.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. Both paths must be
    readable by every executor. Tokens are those of the text with a space before it. Returns
    a row per row of ``docs``: ``doc_id``, the numbers of tokens ``n_a, n_b``, and ``groups``: the
    smallest runs of tokens that end at the same bytes, as ``a1,a2|b1;a3|b2,b3``. Tokens
    of one group are linked; ``n_groups, n_links`` count both. A null or empty text, or one whose
    bytes a tokenizer doesn't keep, has no tokens. ``block, pairs, times`` are for :func:`count_links`.
    """
    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, pairs array<long>, times array<long>"
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part"))
    return docs.mapInArrow(_align(byte_tokenizer, piece_model), kinds)


def _add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what a block's pairs count for in each of its documents."""
    for block in runs(batches, "block"):
        docs = block.filter(pc.is_valid(block["others"]))
        pairs = block.filter(pc.is_null(block["others"]))
        code, total, best = (pairs[c].to_numpy() for c in ("pair", "total", "best"))
        order = np.argsort(code)
        for batch in docs.combine_chunks().to_batches():
            lists = batch.column("pairs")
            at = order[np.searchsorted(code, lists.flatten().to_numpy(), sorter=order)]
            times = batch.column("times").flatten().to_numpy()
            ends = np.cumsum([0, *pc.list_value_length(lists).to_pylist()])
            n_best, count_sum = (np.concatenate([[0], np.cumsum(times * v[at])])[ends] for v in (best, total))
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), pa.array(np.diff(n_best)), pa.array(np.diff(count_sum))], ["others", "n_best", "count_sum"]
            )


def count_links(aligned: DataFrame) -> DataFrame:
    """Compare each document's links with those of the whole corpus.

    ``aligned`` comes from :func:`align_texts`; columns may have been added or dropped, but for ``block,
    pairs, times``. A pair of tokens counts as many documents as link it. Adds ``count_sum``, the
    sum of these counts over the document's links, and ``n_best``, how many of its links have the
    highest count of all pairs with the same A token.
    """
    aligned = materialize(aligned.sparkSession, aligned, "aligned")
    inner = ["block", "pairs", "times"]
    # A pair is one row per block from here on.
    pairs = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("docs"))
    totals = pairs.groupBy("pair").agg(F.sum("docs").alias("total"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    totals = totals.withColumn("best", (F.col("total") == F.max("total").over(same_a)).cast("long"))
    others = F.struct(*[F.col(f"`{c}`") for c in aligned.columns if c not in inner])
    rows = aligned.select(others.alias("others"), *inner).unionByName(
        pairs.join(totals, "pair").select("block", "pair", "total", "best"), allowMissingColumns=True
    )
    kinds = rows.select("others", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(_add_counts, kinds).select("others.*", "n_best", "count_sum")
