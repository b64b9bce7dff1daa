"""Work on groups of rows inside tasks, and on counters summed over all tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SLICE = 1 << 14


def runs(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Tables of neighbouring rows with equal ``keys``; the rows must arrive sorted by them.

    Only one group is held at a time, so callers bound memory by bounding their groups.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for v in values:
            new[1:] |= v[1:] != v[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            key = tuple(v[begin] for v in values)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def deal(rows: DataFrame, id: str) -> DataFrame:
    """Deal each group into as many parts as its column ``chunks`` says, and let every two parts meet.

    Adds ``chunk, low`` and ``high``: rows with equal ``low`` and ``high`` in a group belong to one
    task. A row of a group in one part stays single.
    """
    others = F.expr("if(chunks = 1, array(0L), filter(sequence(0L, chunks - 1), c -> c != chunk))")
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(id), "chunks")).withColumn("other", F.explode(others))
    return rows.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other")).drop("other")


def lowest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the lowest row that the links between rows ``a`` and ``b`` reach."""
    group = np.arange(count)
    while True:
        before = group.copy()
        np.minimum.at(group, a, group[b])
        np.minimum.at(group, b, group[a])
        if (group == before).all():
            return group


def counter_rows(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's counters as rows ``part int, counts binary``, for :func:`sum_counters`.

    Each slice is stored in the smallest number type that holds it.
    """
    for begin in range(0, len(counts), SLICE):
        part = np.zeros(SLICE, np.int64)
        part[: len(counts) - begin] = counts[begin : begin + SLICE]
        if part.any():
            size = next(s for s in (1, 2, 4, 8) if s == 8 or part.max() < 1 << 8 * s)
            data = part.astype(f"<u{size}").tobytes()
            yield pa.RecordBatch.from_pydict({"part": pa.array([begin // SLICE], pa.int32()), "counts": pa.array([data])})


def sum_counters(rows: DataFrame, size: int) -> np.ndarray:
    """Add up the counters of all tasks; the result has ``size`` numbers, whatever the input.

    Each slice of the counters is summed by one task as its rows stream in, so
    neither a task nor the Spark driver holds more than the counters themselves.
    """

    def numbers(data: bytes) -> np.ndarray:
        return np.frombuffer(data, f"<u{len(data) // SLICE}").astype(np.int64)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                total = totals.setdefault(part, np.zeros(SLICE, np.int64))
                total += numbers(counts.as_buffer())
        for part, total in totals.items():
            data = total.astype("<u8").tobytes()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": pa.array([data])})

    total = np.zeros(-(-size // SLICE) * SLICE, np.int64)
    for row in rows.repartition("part").mapInArrow(add, "part int, counts binary").collect():
        total[row["part"] * SLICE : (row["part"] + 1) * SLICE] = numbers(row["counts"])
    return total[:size]
