"""Byte-level BPE over a whole corpus, where every different word is encoded once.

Tasks cut their texts into words and list each word of a block of texts once. The
lists go to the task that encodes those words for the whole corpus. Token ids return to
the block and are put where the words stood. A word is listed once a block at most,
so even the most frequent one makes up a small part of what is shuffled.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, functions as F

from cinelake.llm.grouped import runs
from cinelake.llm.words import pieces

# How the vocabulary's training text was cut into words; no token spans two of them.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text that share one list of words.
BLOCK = 6 << 20
# Texts that are decoded at a time.
TEXTS = 256
# Words whose ids a task remembers at most.
REMEMBERED = 150_000
# Columns of what is shuffled: lists of words or ids with a negative place, then texts.
ROWS = "block long, seen long, place int, doc_id long, body binary, counts binary"


def expand(parts: Iterable[bytes | None], kind: str = "<u4") -> list[np.ndarray]:
    """Numbers of packed columns; nothing stands for none."""
    open_up = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(open_up(p) if p else b"", kind) for p in parts]


class Numbers(dict):
    """Numbers things in the order they are first asked for."""

    def __missing__(self, key: object) -> int:
        self[key] = number = len(self)
        return number


@lru_cache(maxsize=1)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(id) for token, id in map(bytes.split, lines)}


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    shrink = zstandard.ZstdCompressor(level=1).compress
    rows = [(*row[:-2], *(part and shrink(part) for part in row[-2:])) for row in rows]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    names = [part.split()[0] for part in ROWS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _cut(lists: int, texts: bool) -> Callable:
    """The words of each block in ``lists`` lists or, with ``texts``, its texts as numbers of those words."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = regex.compile(WORD).findall
        for number, piece in enumerate(pieces(batches, limit=BLOCK)):
            block = (piece.column("part")[0].as_py() << 33) + number
            numbers = Numbers()
            found = [array("I", map(numbers.__getitem__, words_of(t or ""))) for t in piece.column("text").to_pylist()]
            words = [w.encode() for w in numbers]
            home = np.fromiter(map(crc32, words), np.int64, len(words)) % lists
            order = np.argsort(home, kind="stable")
            seen = crc32(b"".join(words))
            if texts:
                place = np.empty(len(words), "<u4")
                place[order] = np.arange(len(words))
                ids = piece.column("doc_id").to_pylist()
                yield _packed([
                    (block, seen, at, doc, place[np.frombuffer(own, "u4")].tobytes(), None)
                    for at, (doc, own) in enumerate(zip(ids, found))
                ])
            elif words:
                cuts = np.flatnonzero(np.diff(home[order], prepend=-1)).tolist()
                rows = []
                for begin, end in zip(cuts, [*cuts[1:], len(words)]):
                    own = [words[i] for i in order[begin:end].tolist()]
                    sizes = np.fromiter(map(len, own), "<u4", len(own)).tobytes()
                    rows.append((block, seen, int(home[order[begin]]) - lists, None, b"".join(own), sizes))
                yield _packed(rows)

    return cut


def _encode(ranks: str) -> Callable:
    """Lists of words become lists of token ids; a task encodes each of its words once."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words come cut already, so the pattern takes all of each.
        ids_of = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=read_ranks(ranks), special_tokens={}).encode_ordinary
        known: dict[bytes, array] = {}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                (body,), (sizes,) = expand([row["body"]], "u1"), expand([row["counts"]])
                body, ends = body.tobytes(), np.cumsum(sizes, dtype=np.int64).tolist()
                ids, counts = array("I"), array("I")
                for begin, end in zip([0, *ends], ends):
                    word = body[begin:end]
                    own = known.get(word)
                    if own is None:
                        own = known[word] = array("I", ids_of(word.decode()))
                    ids.extend(own)
                    counts.append(len(own))
                rows.append((row["block"], row["seen"], row["place"], None, ids.tobytes(), counts.tobytes()))
                if len(known) > REMEMBERED:
                    known.clear()
            if rows:
                yield _packed(rows)

    return encode


def _assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the ids of each block's words where its texts have those words."""
    for block in runs(batches, "block"):
        lists, texts = block.filter(pc.less(block["place"], 0)), block.filter(pc.greater_equal(block["place"], 0))
        if pc.count_distinct(block["seen"]).as_py() > 1 or not len(texts):
            raise RuntimeError("the texts differed between two readings; store them before they are encoded")
        ids, counts = (np.concatenate([np.zeros(0, "<u4"), *expand(lists[c].to_pylist())]) for c in ("body", "counts"))
        ids, counts = ids.astype(np.int32), counts.astype(np.int64)
        starts = np.cumsum(counts) - counts
        found = []
        for words in expand(texts["body"].to_pylist()):
            sizes = counts[words]
            ends = np.cumsum(sizes)
            found.append(ids[np.repeat(starts[words] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)])
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        column = pa.ListArray.from_arrays(offsets, np.concatenate(found))
        yield pa.RecordBatch.from_arrays([texts["doc_id"].combine_chunks(), column], ["doc_id", "ids"])


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every row of ``docs``, which needs ``doc_id`` (bigint) and ``text``: ``doc_id, ids array<int>``.

    ``ranks`` is a rank file that every executor can read. Strings of special tokens are plain
    text. Null and empty texts have no ids; repeated rows and rows without a doc_id are
    encoded like others; other columns are ignored. ``docs`` is read twice and must give the
    same texts both times, as stored tables do; otherwise the job fails.
    """
    lists = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part"))
    words = docs.mapInArrow(_cut(lists, texts=False), ROWS).repartition("place").mapInArrow(_encode(ranks), ROWS)
    blocks = words.union(docs.mapInArrow(_cut(lists, texts=True), ROWS))
    return blocks.repartition("block").sortWithinPartitions("block", "place").mapInArrow(_assemble, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """The bytes that the token ids in ``ids`` stand for: ``doc_id, ids, decoded binary``.

    Every task joins its ids to the whole token table, whose size the vocabulary sets. Null ids give
    null, no ids give no bytes, and an id that the table lacks fails the job.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = read_ranks(ranks)
        table: list[bytes | None] = [None] * (max(known.values(), default=-1) + 1)
        for token, id in known.items():
            table[id] = token
        tokens = pa.array(table, pa.binary())
        # Texts are long beside their number, so few are decoded at a time.
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
            ids = batch.column("ids")
            parts = tokens.take(ids.flatten())
            if parts.null_count:
                raise ValueError("an id is null or has no token")
            offsets = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).astype(np.int32)
            decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")
            decoded = pc.if_else(ids.is_valid(), decoded, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
