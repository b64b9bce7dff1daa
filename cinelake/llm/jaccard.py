"""Groups of texts that share most of their word shingles: a size-aware set join.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a
threshold. The join treats sets by size:

* Small sets list every subset that a similar set could share whole. Two small
  sets with a common subset that is large enough are linked without a check.
* Large sets go into inverted lists under their rarest shingles, one more than a
  similar set may lack, so similar sets meet in a list. Each list is scanned, and
  small bit sketches rule out most sets that only share a passage. The others are
  gathered, and the lists within a gathering are scanned to count what every two
  sets have in common.

The size that divides them is the one with the least estimated work for the
sizes at hand. Passages that many texts share cause no work: their shingles are
frequent, so they come last in every set and stay out of the lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.grouped import counter_rows, deal, lowest_linked, runs, sum_counters
from cinelake.llm.words import find_shingles, find_words, mix, pieces
from cinelake.session import materialize

# Sets beyond this size are never listed by subsets: the subsets grow too many.
MOST_SMALL = 24
# Work of checking one set of a large pair, in rows of a subset or list.
CHECK = 12
# Sets of one list that one task compares at once.
TASK_SETS = 4000
# Shingles that one task compares at once (8 bytes each).
TASK_SHINGLES = 2_000_000


def least_part(size: int, share: tuple[int, int]) -> int:
    """Fewest shingles that a similar set must have in common with a set of ``size``."""
    return -(-size * share[0] // share[1])


def shingle_levels(texts: DataFrame, shingle: int, counters: int) -> np.ndarray:
    """How frequent each shingle is, as a level from 0 to 255, by hashed counters.

    Eight levels double the count. The table has ``counters`` bytes for any input.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.int64)
        for piece in pieces(batches):
            shingles, _ = find_shingles(find_words(piece.column("text")), shingle)
            counts += np.bincount((shingles % np.uint64(counters)).astype(np.int64), minlength=counters)
        yield from counter_rows(counts)

    totals = sum_counters(texts.select("text").mapInArrow(count, "part int, counts binary"), counters)
    return np.minimum(8 * np.log2(1 + totals), 255).astype(np.uint8)


def text_sets(piece: pa.RecordBatch, shingle: int, levels: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct shingles, rarest first: 8 bits of frequency level, then 56 of hash."""
    shingles, first = find_shingles(find_words(piece.column("text")), shingle)
    level = levels[(shingles % np.uint64(len(levels))).astype(np.int64)].astype(np.uint64)
    members = (level << np.uint64(56)) | (shingles >> np.uint64(8))
    return [np.unique(members[a:b]) for a, b in zip(first, first[1:])]


def subsets(members: np.ndarray, fewest: int) -> list[int]:
    """Hashes of all subsets of ``members`` with at least ``fewest`` of them, by size from the largest."""
    codes = mix(members).tolist()
    sizes, sums = [], []
    for out in range(len(codes) - fewest + 1):
        for left in combinations(codes, out):
            sizes.append(len(codes) - out)
            sums.append((sum(codes) - sum(left)) % 2**64)
    return list(zip(sizes, _signed(mix(np.array(sums, np.uint64))).tolist()))


def small_limit(sizes: dict[int, int], share: tuple[int, int]) -> int:
    """The size up to which listing subsets costs least, given how many sets have each size."""

    def lists(size: int) -> int:
        return size - least_part(size, share) + 1

    def cost(limit: int) -> int:
        total = 0
        for size, count in sizes.items():
            if size <= limit:
                total += count * sum(math.comb(size, out) for out in range(lists(size)))
            if size >= least_part(limit + 1, share):
                total += count * (lists(size) + CHECK * (size > limit))
        return total

    return min(range(MOST_SMALL + 1), key=cost)


def sketch(members: np.ndarray) -> bytes:
    """Parity bits: each member flips one bit, of about half as many as there are members.

    Two sets differ in at least as many members as their sketches differ in bits.
    A sketch folded in half, one half flipping the other, is the next smaller one.
    """
    size = 1 << max(8, (len(members) - 1).bit_length() - 1)
    return np.packbits(np.bincount((mix(members) % np.uint64(size)).astype(np.int64), minlength=size) % 2 == 1).tobytes()


def plausible(sizes: np.ndarray, sketches: list[bytes], share: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may be similar by size and sketch; no similar pair is missing."""
    width = np.array([len(s) for s in sketches])
    found = [np.zeros((2, 0), np.int64)]
    for bits in np.unique(width):
        own, next_up = np.flatnonzero(width == bits), np.flatnonzero(width == 2 * bits)
        rows = np.concatenate([own, next_up])
        parity = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), -1)
        if len(next_up):
            wide = np.frombuffer(b"".join(sketches[i] for i in next_up), np.uint64).reshape(len(next_up), 2, -1)
            parity = np.concatenate([parity, wide[:, 0] ^ wide[:, 1]])
        for at, i in enumerate(own):
            differ = np.bitwise_count(parity[at + 1 :] ^ parity[at]).sum(axis=1, dtype=np.int64)
            other = sizes[rows[at + 1 :]]
            # Similar sets differ in (share[1] - share[0]) of every (share[1] + share[0]) members at most.
            near = differ * (share[0] + share[1]) <= (share[1] - share[0]) * (sizes[i] + other)
            near &= np.minimum(other, sizes[i]) * share[1] >= np.maximum(other, sizes[i]) * share[0]
            found.append(np.stack([np.full(near.sum(), i), rows[at + 1 :][near]]))
    return tuple(np.concatenate(found, axis=1))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _describe(shingle: int, share: tuple[int, int], levels: np.ndarray):
    """Per text: size and two checksums of its set, the rarest shingles, and all of a small set."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets = text_sets(piece, shingle, levels)
            sums = np.array([[mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64)] for s in sets], np.uint64)
            rare = [_signed(s[: len(s) - least_part(len(s), share) + 1]) if len(s) else s[:0] for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": piece.column("doc_id"),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "sum_a": pa.array(_signed(sums[:, 0])),
                    "sum_b": pa.array(_signed(sums[:, 1])),
                    "rare": pa.array(rare, pa.list_(pa.int64())),
                    "sketch": pa.array([sketch(s) for s in sets], pa.binary()),
                    "small": pa.array(
                        [_signed(s) if len(s) <= MOST_SMALL else None for s in sets], pa.list_(pa.int64())
                    ),
                }
            )

    return describe


def _hub_links(rows: DataFrame) -> DataFrame:
    """Ties every row ``key, id, n`` to the smallest set under its key: a row fewer than the key has, never pairs."""
    hubs = rows.groupBy("key").agg(F.min(F.struct("n", "id")).alias("hub"), F.count("*").alias("held"))
    hubs = hubs.where("held > 1").select("key", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n"))
    return rows.join(hubs, "key").where("id != hub")


def _small_links(sets: DataFrame, limit: int, share: tuple[int, int]) -> DataFrame:
    """Links of sets up to ``limit``, by common subsets.

    The smallest set under a subset is tied to the others it resembles. That keeps
    every group together: if two sets resemble each other by this subset, each
    resembles the smallest one too.
    """

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, members in zip(batch.column("doc_id").to_pylist(), batch.column("small").to_pylist()):
                size = len(members)
                found = subsets(np.array(members, np.int64).view(np.uint64), least_part(size, share))
                out += [(key, doc, size, common) for common, key in found]
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.RecordBatch.from_pydict(
                {k: pa.array(v, pa.int64()) for k, v in zip(("key", "id", "n", "common"), columns)}
            )

    rows = sets.where(F.col("n").between(1, limit)).select("doc_id", "small")
    pairs = _hub_links(rows.mapInArrow(listed, "key long, id long, n long, common long"))
    alike = F.col("common") * share[1] >= (F.col("n") + F.col("hub_n") - F.col("common")) * share[0]
    return pairs.where(alike).select(F.col("id").alias("a"), F.col("hub").alias("b"))


def _meet(share: tuple[int, int]):
    """Ties the sets of each inverted list that may be similar."""

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "key", "low", "high"):
            ids = rows.column("id").to_numpy()
            a, b = plausible(rows.column("n").to_numpy(), rows.column("sketch").to_pylist(), share)
            if len(a):
                group = lowest_linked(len(ids), a, b)
                tied = np.flatnonzero(group != np.arange(len(ids)))
                yield pa.RecordBatch.from_pydict({"a": pa.array(ids[tied]), "b": pa.array(ids[group[tied]])})

    return meet


def _scan_lists(share: tuple[int, int]):
    """Links within each gathered block of sets, by scanning the block's inverted lists."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "cluster", "low", "high"):
            ids = block.column("doc_id").to_numpy()
            held = block.column("members").combine_chunks()
            bounds = held.offsets.to_numpy().astype(np.int64)
            values = held.values.to_numpy()
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(ids)), sizes)
            order = np.argsort(values[bounds[0] : bounds[-1]], kind="stable")
            bounds = bounds - bounds[0]
            values = values[order + held.offsets[0].as_py()]
            begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
            lengths = np.diff(np.concatenate([begins, [len(values)]]))
            of_list = np.empty(len(values), np.int64)
            of_list[order] = np.repeat(np.arange(len(begins)), lengths)
            owner = owner[order]
            group = np.arange(len(ids))
            links = []
            for i in range(len(ids)):
                lists = of_list[bounds[i] : bounds[i + 1]]
                taken = lengths[lists]
                at = np.repeat(begins[lists] - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())
                common = np.bincount(owner[at], minlength=len(ids))[:i]
                alike = np.flatnonzero(common * share[1] >= (sizes[i] + sizes[:i] - common) * share[0])
                # One link to each group that the earlier sets form already.
                for other in alike[np.unique(group[alike], return_index=True)[1]]:
                    links.append((ids[i], ids[other]))
                    group[group == group[other]] = group[i]
            yield pa.RecordBatch.from_pydict(
                {k: pa.array([x[j] for x in links], pa.int64()) for j, k in enumerate("ab")}
            )

    return scan


def _large_links(texts: DataFrame, sets: DataFrame, limit: int, shingle: int, share: tuple[int, int],
                 levels: np.ndarray) -> DataFrame:
    """Links with a set larger than ``limit``, by inverted lists."""
    spark = texts.sparkSession
    large = sets.where(F.col("n") >= least_part(limit + 1, share))
    listed = large.select(F.explode("rare").alias("key"), F.col("doc_id").alias("id"))
    lengths = listed.groupBy("key").agg(F.ceil(F.count("*") / TASK_SETS).alias("chunks"), F.count("*").alias("held"))
    listed = deal(listed.join(lengths.where("held > 1").drop("held"), "key"), "id")
    listed = listed.join(large.select(F.col("doc_id").alias("id"), "n", "sketch"), "id")
    keys = ["key", "low", "high"]
    met = listed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_meet(share), "a long, b long")
    gathered = connected_components(met)
    gathered = gathered.join(sets.select(F.col("doc_id").alias("id"), "n"), "id")
    # A gathering too large for one task is dealt into chunks, and every two chunks meet in a block.
    totals = gathered.groupBy("component").agg(F.ceil(F.sum("n") / TASK_SHINGLES).alias("chunks"))
    gathered = gathered.join(totals, "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("cluster"), "chunks",
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            members = [_signed(s) for s in text_sets(piece, shingle, levels)]
            columns = {k: piece.column(k) for k in ("doc_id", "cluster", "chunks")}
            yield pa.RecordBatch.from_pydict({**columns, "members": pa.array(members, pa.list_(pa.int64()))})

    full = texts.join(gathered, "doc_id").mapInArrow(
        read, "doc_id long, cluster long, chunks long, members array<long>"
    )
    keys = ["cluster", "low", "high"]
    found = deal(full, "doc_id").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_scan_lists(share), "a long, b long")
    return materialize(spark, found, "links")


def similar_texts(docs: DataFrame, shingle: int = 5, share: tuple[int, int] = (4, 5),
                  counters: int = 1 << 20) -> DataFrame:
    """Group texts whose shingle sets have ``share[0] / share[1]`` or more of their union in common.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. A
    text's set holds its distinct runs of ``shingle`` words, A-Z read as a-z; with
    fewer words, the whole sequence is the only one. Returns one row per row of
    ``docs`` with a doc_id: ``doc_id, n_shingles, component_id``, where component_id is the
    smallest doc_id that links reach. Null, empty and blank texts have no
    shingles and stand alone. Repeated rows repeat in the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    levels = shingle_levels(texts, shingle, counters)
    kinds = "doc_id long, n long, sum_a long, sum_b long, rare array<long>, sketch binary, small array<long>"
    every = materialize(spark, texts.mapInArrow(_describe(shingle, share, levels), kinds), "sets")
    # Texts with equal sets are one from here on; the smallest doc_id stands for them.
    same = every.where("n > 0").groupBy("sum_a", "sum_b").agg(F.min("doc_id").alias("first_id"))
    sets = every.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    sets = materialize(spark, sets.dropDuplicates(["doc_id"]), "sets")
    sizes = {r["n"]: r["count"] for r in sets.where(F.col("n") <= 2 * MOST_SMALL).groupBy("n").count().collect()}
    limit = small_limit(sizes, share)
    links = _small_links(sets, limit, share).union(_large_links(texts, sets, limit, shingle, share, levels))
    groups = connected_components(links).select(F.col("id").alias("first_id"), "component")
    return (
        every.join(same, ["sum_a", "sum_b"], "left")
        .join(groups, "first_id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"),
                F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
