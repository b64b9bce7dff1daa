"""Near-equal vectors, found by hashing random projections to cells of the E8 lattice.

E8 packs eight dimensions more tightly than a grid, so close vectors share a cell
more often for the same cell size. Each of several tables projects the vectors
anew. A vector is at home in its nearest cell and visits the next cells towards
it; only vectors that meet in a cell are compared, by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.grouped import deal, lowest_linked, runs
from cinelake.llm.words import mix
from cinelake.session import materialize

# Vectors of a cell that one task compares with as many others; fuller cells are dealt to several tasks.
CHUNK = 1500


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to its neighbours."""
    found = []
    for a, b in combinations(range(8), 2):
        for x, y in product((-1.0, 1.0), repeat=2):
            found.append([x if i == a else y if i == b else 0.0 for i in range(8)])
    found += [list(v) for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(found)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: whole or half coordinates with an even sum."""

    def even(values: np.ndarray) -> np.ndarray:
        whole = np.round(values)
        off = values - whole
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(whole.sum(axis=1) % 2)
        whole[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
        return whole

    whole, half = even(points), even(points - 0.5) + 0.5
    nearer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def lattice_cells(vectors: np.ndarray, tables: int, visits: int, width: float) -> np.ndarray:
    """Cell codes of unit vectors, by vector, table, and home first, then ``visits`` neighbours."""
    steps = shortest_vectors()
    place = mix(np.arange(8) + 7) | np.uint64(1)
    cells = np.empty((len(vectors), tables, 1 + visits), np.uint64)
    for table in range(tables):
        axes = np.random.default_rng([table, vectors.shape[1]]).standard_normal((vectors.shape[1], 8))
        points = vectors @ axes / width
        home = nearest_points(points)
        near = np.argsort(-((points - home) @ steps.T), axis=1, kind="stable")[:, :visits]
        corners = np.concatenate([home[:, None, :], home[:, None, :] + steps[near]], axis=1)
        codes = (np.round(2 * corners).astype(np.int64).astype(np.uint64) * place).sum(axis=2, dtype=np.uint64)
        cells[:, table] = mix(codes + np.uint64(table))
    return cells


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _find_cells(tables: int, visits: int, width: float):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                cells = lattice_cells(_unit(part.column("vector")), tables, visits, width)
                flat = pa.array(cells.reshape(-1).view(np.int64))
                ends = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * tables * (1 + visits))
                yield part.append_column("cells", pa.ListArray.from_arrays(ends, flat))

    return find


def _compare(least: float, tables: int):
    """Links within each cell: how many each vector gains, and its group in the cell."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "label", "size", "place", "cell", "low", "high"):
            ids = block.column("id").to_numpy()
            vectors = _unit(block.column("vector").combine_chunks())
            cells = block.column("cells").combine_chunks().flatten().to_numpy().reshape(len(ids), tables, -1)
            copies, chunk = block.column("copies").to_numpy(), block.column("chunk").to_numpy()
            table, cell = block.column("place")[0].as_py(), block.column("cell")[0].as_py()
            low, high, chunks = (block.column(c)[0].as_py() for c in ("low", "high", "chunks"))
            gained = np.zeros(len(ids), np.int64)
            home = np.flatnonzero(cells[:, table, 0] == cell)
            pairs = []
            for begin in range(0, len(home), 256):
                rows = home[begin : begin + 256]
                a, b = np.nonzero(vectors[rows] @ vectors.T >= least)
                a = rows[a]
                at_home = cells[b, table, 0] == cell
                # Two vectors at home here are one pair, not two.
                keep = (a != b) & (~at_home | (a < b))
                pairs.append(np.stack([a[keep], b[keep]]))
            a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
            # A pair counts only where it meets first: by table, then in the cell of the smaller id.
            first = np.ones(len(a), bool)
            for earlier in range(table):
                first &= ~(cells[a, earlier, :1] == cells[b, earlier]).any(axis=1)
                first &= ~(cells[b, earlier, :1] == cells[a, earlier]).any(axis=1)
            both = (cells[b, table, :1] == cells[a, table]).any(axis=1) & (cells[b, table, 0] != cell)
            first &= ~(both & (ids[b] < ids[a]))
            # Chunks meet several times; pairs inside one count at its first meeting.
            own = np.where(chunk[a] == chunks - 1, max(chunks - 2, 0), chunk[a])
            first &= (chunk[a] != chunk[b]) | (chunks == 1) | ((own == low) & (np.minimum(own + 1, chunks - 1) == high))
            np.add.at(gained, a[first], copies[b[first]])
            np.add.at(gained, b[first], copies[a[first]])
            group = lowest_linked(len(ids), a, b)
            useful = (gained > 0) | (group != np.arange(len(ids)))
            yield pa.RecordBatch.from_pydict(
                {"id": pa.array(ids[useful]), "gained": pa.array(gained[useful]), "other": pa.array(ids[group][useful])}
            )

    return compare


def near_vectors(rows: DataFrame, least: float = 0.93, tables: int = 4, visits: int = 3,
                 width: float = 1.5) -> DataFrame:
    """Groups of vectors with the same label and a cosine of ``least`` or more.

    ``rows`` needs ``vec_id`` (bigint), ``embedding`` (array of numbers) and ``label``;
    other columns are ignored. Returns one row per row of ``rows``: ``vec_id, n_links`` (other
    vectors linked directly), ``component_id`` (the smallest vec_id that links reach) and
    ``kept`` (the one that stands for its component). No link is below ``least``; more
    tables or visits miss fewer. A vector that is null, empty, zero, or has a null or non-finite
    number links with nothing, nor does one without a label or vec_id.
    Vectors of different lengths are never compared. Repeated rows count as further vectors.
    """
    spark = rows.sparkSession
    every = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    )
    # Equal vectors are one from here on; the smallest vec_id stands for them.
    key = [F.xxhash64("label").alias("label"), "vector"]
    usable_rows = every.where(usable).select("vec_id", *key)
    one = usable_rows.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    kinds = "label long, vector array<double>, id long, copies long, cells array<long>"
    one = materialize(spark, one.mapInArrow(_find_cells(tables, visits, width), kinds), "vectors")
    met = one.select("id", "label", F.size("vector").alias("size"), F.posexplode("cells").alias("place", "cell"))
    met = met.withColumn("place", F.expr(f"place div {1 + visits}").cast("long"))
    where = ["label", "size", "place", "cell"]
    full = met.groupBy(where).agg(F.count("*").alias("held")).where("held > 1")
    met = met.join(full, where).withColumn("chunks", F.ceil(F.col("held") / CHUNK))
    met = deal(met, "id")
    blocks = met.drop("held").join(one.select("id", "vector", "copies", "cells"), "id")
    where = [*where, "low", "high"]
    links = blocks.repartition(*where).sortWithinPartitions(*where)
    links = materialize(spark, links.mapInArrow(_compare(least, tables), "id long, gained long, other long"), "links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("id").agg(F.sum("gained").alias("gained"))
    one = one.select("id", "copies", "label", "vector").join(counts, "id", "left").join(groups, "id", "left")
    known = usable_rows.join(one, ["label", "vector"]).select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("gained", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = every.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).alias("n_links"), "vec_id")
    found = known.union(alone)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
