"""Exact copies of texts, found with counting quotient filters.

Every task counts the 64-bit fingerprints of its own texts in a filter. Filters
of the same fingerprint range are merged by their sorted remainders, which loses
nothing. Only texts whose fingerprint was counted more than once are then
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cinelake.session import materialize

# A fingerprint's bits from the top: which filter, its quotient, its remainder.
RANGE_BITS, QUOTIENT_BITS, REMAINDER_BITS = 10, 10, 44


class CountingQuotientFilter(NamedTuple):
    """Counts of fingerprints of one range.

    ``occupied`` has a bit for each quotient that occurs. Remainders are stored
    in runs, one run per occupied quotient and each sorted; ``run_ends`` has a bit
    for each stored remainder, set at the last of a run. A remainder takes six bytes.
    """

    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray) -> CountingQuotientFilter:
        """From sorted, distinct fingerprints without their range bits."""
        quotients = fingerprints >> np.uint64(REMAINDER_BITS)
        occupied = np.zeros(1 << QUOTIENT_BITS, bool)
        occupied[quotients.astype(np.int64)] = True
        ends = np.ones(len(quotients), bool)
        ends[:-1] = quotients[1:] != quotients[:-1]
        rest = (fingerprints & np.uint64((1 << REMAINDER_BITS) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)
        return cls(np.packbits(occupied).tobytes(), np.packbits(ends).tobytes(), rest[:, :6].tobytes(),
                   counts.astype("<i8").tobytes())

    def contents(self) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprints, sorted, and their counts."""
        counts = np.frombuffer(self.counts, "<i8")
        rest = np.zeros((len(counts), 8), np.uint8)
        rest[:, :6] = np.frombuffer(self.remainders, np.uint8).reshape(-1, 6)
        ends = np.flatnonzero(np.unpackbits(np.frombuffer(self.run_ends, np.uint8), count=len(counts)))
        quotients = np.flatnonzero(np.unpackbits(np.frombuffer(self.occupied, np.uint8)))
        repeated = np.repeat(quotients, np.diff(np.concatenate([[-1], ends]))).astype(np.uint64)
        return (repeated << np.uint64(REMAINDER_BITS)) | rest.view("<u8").ravel(), counts


def add_up(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with their counts added."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    begins = np.flatnonzero(np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]]))
    return fingerprints[begins], np.add.reduceat(counts, begins)


def merge(filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
    """One filter with the counts of all; what is held grows with the distinct fingerprints."""
    held, waiting, size = None, [], 0
    for one in filters:
        waiting.append(one.contents())
        size += len(waiting[-1][0])
        if held is None or size > len(held[0]):
            held = add_up(*map(np.concatenate, zip(*([held] if held else []), *waiting)))
            waiting, size = [], 0
    if waiting:
        held = add_up(*map(np.concatenate, zip(held, *waiting)))
    return CountingQuotientFilter.build(*held)


FILTER_ROWS = "part int, occupied binary, run_ends binary, remainders binary, counts binary"


def _filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's filters, one per fingerprint range."""
    held = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
    for batch in batches:
        new = batch.column("fingerprint").to_numpy().view(np.uint64)
        held = add_up(np.concatenate([held[0], new]), np.concatenate([held[1], np.ones(len(new), np.int64)])) \
            if len(new) else held
    parts = (held[0] >> np.uint64(QUOTIENT_BITS + REMAINDER_BITS)).astype(np.int64)
    inner = held[0] & np.uint64((1 << (QUOTIENT_BITS + REMAINDER_BITS)) - 1)
    cuts = np.searchsorted(parts, np.arange((1 << RANGE_BITS) + 1))
    rows = [
        (part, *CountingQuotientFilter.build(inner[a:b], held[1][a:b]))
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
    ]
    if rows:
        names = ("part", *CountingQuotientFilter._fields)
        kinds = (pa.int32(), *[pa.binary()] * 4)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the filters of each range; return the fingerprints counted more than once."""
    merged: dict[int, CountingQuotientFilter] = {}
    waiting: list[CountingQuotientFilter] = []
    last = None

    def close() -> pa.RecordBatch:
        fingerprints, counts = merge(waiting).contents()
        whole = fingerprints[counts > 1] | np.uint64(last << (QUOTIENT_BITS + REMAINDER_BITS))
        return pa.RecordBatch.from_pydict({"fingerprint": pa.array(whole.view(np.int64))})

    for batch in batches:
        for part, *fields in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if waiting and part != last:
                yield close()
                waiting = []
            last = part
            waiting.append(CountingQuotientFilter(*fields))
            if len(waiting) == 256:
                waiting = [merge(waiting)]
    if waiting:
        yield close()


def find_copies(docs: DataFrame) -> DataFrame:
    """Groups of rows with identical text, the row with the largest doc_id staying.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text
    equals an empty one; nothing else about a text is changed before comparing.
    Returns one row per row of ``docs``: ``doc_id, keep_id`` (of the row that stays),
    ``group_size, kept, text_sha256``. If a doc_id repeats with the same text,
    all its rows are counted and marked alike. A null doc_id is kept only if no
    other row has its text.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    filters = texts.select("fingerprint").mapInArrow(_filters, FILTER_ROWS)
    repeated = filters.repartition("part").sortWithinPartitions("part").mapInArrow(_repeated, "fingerprint long")
    repeated = materialize(spark, repeated, "fingerprints")
    groups = (
        texts.join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = texts.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256"))
    found = rows.join(groups, ["fingerprint", "text_sha256"], "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("doc_id") == keep, keep.isNull()).alias("kept"), "text_sha256",
    )
