"""Pack tokenised texts into training sequences under several limits at once.

A sequence may hold so many tokens, so many separate pieces and so many tokens
that bear loss. Each next piece is the one whose needs point most in the
direction of the room left (the largest dot product) among those that fit.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cinelake.llm.words import pieces

# Pieces that wait for a place at the same time; more of them leave smaller gaps.
WAITING = 512
# Words whose ids a task remembers.
REMEMBERED = 300_000
# These are white space to str.split but not to tokenizers; a text with one is not split into words.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


class Piece(NamedTuple):
    """Part of a document: ``ids`` as little-endian 32-bit numbers, the first ``start`` ids being elsewhere."""

    doc_id: int | None
    start: int
    ids: bytes
    loss: int
    doc_tokens: int


class WordIds(dict):
    """Token ids of words, remembered, for tokenizers that lower-case and never join words across white space.

    Words seen lately are kept in two generations, so memory stays bounded and
    frequent words stay known. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[str, bytes] = {}
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        settings = json.loads(self.tokenizer.to_str())
        steps = [s["type"] for s in (settings["normalizer"] or {}).get("normalizers", [])]
        cuts = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        by_word = steps == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
        self.parts = regex.compile(cuts[0]["pattern"]["Regex"]) if by_word else None

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            # Letters below U+0250 are in composed form already and have one lower case; <| may begin a special token.
            if max(word) >= "\u0250" or "\u0130" in word or "<|" in word:
                ids = self.encode(word)
            else:
                parts = self.parts.findall(word.lower())
                if parts == [word]:
                    spelled = word if word.isascii() else self.bytes.pre_tokenize_str(word)[0][0]
                    tokens = [t.id for t in self.tokenizer.model.tokenize(spelled)]
                    ids = struct.pack(f"<{len(tokens)}I", *tokens)
                else:
                    ids = b"".join([self[part] for part in parts])
        self[word] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit numbers; a null text has none."""
        if not text:
            return b""
        if self.parts is None or any(c in text for c in SEPARATORS):
            return self.encode(text)
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The tokenizer of this Python process, which outlives a task."""
    return WordIds(path)


def fill(waiting: list[Piece], limits: tuple[int, int, int], keep: int, ahead: int | None = None) -> Iterator[list[Piece]]:
    """Full sequences from ``waiting``, which is left with ``keep`` pieces or fewer.

    With ``ahead``, each begins with the piece that waits longest and goes on with some of the next so many.
    """
    needs = np.array([[len(p.ids) // 4, 1, p.loss] for p in waiting], np.int64).reshape(-1, 3)
    free = np.ones(len(waiting), bool)
    scale = 1 / np.maximum(np.array(limits, float), 1) ** 2
    left = len(waiting)
    while left > keep:
        room, taken = np.array(limits, np.int64), []
        near = free.copy()
        if ahead:
            near[np.flatnonzero(free)[ahead:]] = False
        while True:
            fits = np.flatnonzero(near & (needs[:, 0] <= room[0]) & (needs[:, 2] <= room[2])) if room[1] else []
            if not len(fits):
                break
            best = fits[0] if ahead and not taken else fits[np.argmax(needs[fits] @ (room * scale))]
            free[best] = near[best] = False
            room = room - needs[best]
            taken.append(waiting[best])
        left -= len(taken)
        yield taken
    waiting[:] = [p for p, f in zip(waiting, free) if f]


def pack_texts(docs: DataFrame, tokenizer: str, length: int = 2048, segments: int = 64, loss: int | None = None,
               prompt: str | None = None, end_id: int = 1, ahead: int | None = None) -> DataFrame:
    """Pack every row of ``docs`` into sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``. A row's tokens are those of its text and then
    ``end_id``. ``prompt`` may name a column whose tokens go before them and bear no
    loss, as in instruction data. A sequence holds at most ``segments`` pieces and
    ``loss`` loss-bearing tokens (default: no such limit). Rows longer than a sequence,
    or with more loss, are cut; all tokens are kept.

    Returns a row per piece: ``doc_id, start`` (the row's tokens before it), ``length, ids``
    (little-endian 32-bit), ``doc_tokens, sequence_id, offset``. A null text has no tokens
    but the end. Repeated rows and rows without an id are packed like others. Each
    task packs its own rows, without a shuffle; ``tokenizer`` is a path every executor can read.

    With ``ahead``, sequence_id follows the order of the rows: each sequence begins with the
    first piece not yet packed, and takes others only from the next ``ahead`` pieces.
    """
    loss = loss or length
    size = min(length, loss)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).text
        end = np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        waiting: list[Piece] = []

        def rows(sequences: Iterable[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    count = len(p.ids) // 4
                    out.append((p.doc_id, p.start, count, p.ids, p.doc_tokens, number, offset))
                    offset += count
                number += 1
            if out:
                kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        for piece in pieces(batches):
            texts = map(encode, piece.column("text").to_pylist())
            prompts = map(encode, piece.column("prompt").to_pylist())
            full = []
            for doc, before, after in zip(piece.column("doc_id").to_pylist(), prompts, texts):
                ids = before + after + end
                for at in range(0, len(ids), 4 * size):
                    part = ids[at : at + 4 * size]
                    bears = max(0, at + len(part) - max(at, len(before))) // 4
                    one = Piece(doc, at // 4, part, bears, len(ids) // 4)
                    (full if len(part) == 4 * length and not ahead else waiting).append(one)
            yield from rows([p] for p in full)
            if len(waiting) > 2 * WAITING:
                yield from rows(fill(waiting, (length, segments, loss), WAITING, ahead))
        yield from rows(fill(waiting, (length, segments, loss), 0, ahead))

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    before = F.col(prompt) if prompt else F.lit(None)
    return docs.select("doc_id", "text", before.cast("string").alias("prompt")).mapInArrow(pack, kinds)
