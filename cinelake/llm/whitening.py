"""Whiten vectors: turn them so that their components are uncorrelated, each with variance one.

Spark sums up the covariance of all vectors. Its principal components come from spectral
divide and conquer: the polar factor of the covariance less a shift tells the directions of
larger variance from the others, and each part is divided again. The few directions
kept then go to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """What :func:`fit_whitening` learned from ``n`` vectors.

    ``sums`` are those of each dimension, ``directions`` the unit components as columns by
    falling ``variances``, ``total`` the variance of all dimensions.
    """

    n: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - np.array(self.sums, float) / max(self.n, 1)
        return centred @ self.directions / np.sqrt(self.variances)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become their signs.

    Dynamically weighted Halley steps, each a QR decomposition; ``low`` bounds the smallest
    singular value from below and sets the weights, so a handful of steps do for any matrix.
    """
    size = len(a)
    x, low = a / np.linalg.norm(a), EPS
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        wa = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))
        after = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        moved = np.linalg.norm(after - x)
        x = (after + after.T) / 2
        if moved < 1e-8 and 1 - low < 1e-8:
            break
    return x


def principal_components(v: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    scale = np.linalg.norm(v)

    def divide(part: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        size = len(part)
        mean = np.trace(part) / size
        spread = np.linalg.norm(part - mean * np.eye(size)) / np.sqrt(size)
        if size == 1 or spread <= EPS * scale:
            return np.full(size, mean), np.eye(size)
        # Eigenvalues lie on both sides of every one of these shifts; the first may hit one itself.
        best = None
        for step in (0, 0.5, -0.5, 0.25, -0.25):
            upper = (polar_factor(part - (mean + step * spread / np.sqrt(size)) * np.eye(size)) + np.eye(size)) / 2
            count = min(max(round(np.trace(upper)), 1), size - 1)
            basis = np.random.default_rng(0).normal(size=(size, size))
            for _ in range(3):
                basis, _ = np.linalg.qr(np.hstack([upper @ basis[:, :count], basis[:, count:] - upper @ basis[:, count:]]))
            turned = basis.T @ part @ basis
            coupling = np.linalg.norm(turned[:count, count:])
            if best is None or coupling < best[0]:
                best = coupling, count, basis, turned
            if coupling <= 8 * size * EPS * scale:
                break
        _, count, basis, turned = best
        turned = (turned + turned.T) / 2
        values, vectors = divide(turned[:count, :count], wanted)
        vectors = basis[:, :count] @ vectors
        if count < wanted:
            more, others = divide(turned[count:, count:], wanted - count)
            values, vectors = np.concatenate([values, more]), np.hstack([vectors, basis[:, count:] @ others])
        return values, vectors

    values, vectors = divide(v, wanted)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has numbers, all of them finite."""
    return rows.where(f"size(`{column}`) > 0 AND forall(`{column}`, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))")


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors as rows of a matrix."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError("vectors differ in length")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(sizes), -1)


def _summed(rows: DataFrame, kind: str, add: Callable[[np.ndarray], np.ndarray]) -> tuple[int, list]:
    """The number of vectors and the sum of what ``add`` makes of each batch of them, cell by cell."""

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, None
        for batch in batches:
            if batch.num_rows:
                part = add(_matrix(batch.column(0))).ravel()
                if sums is not None and len(sums) != len(part):
                    raise ValueError("vectors differ in length")
                n, sums = n + batch.num_rows, part if sums is None else sums + part
        if n:
            yield pa.RecordBatch.from_pydict({"n": pa.array([n] * len(sums)), "cell": pa.array(range(len(sums))), "value": pa.array(sums)})

    cells = rows.mapInArrow(total, f"n long, cell long, value {kind}").groupBy("cell").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    found = sorted(cells.collect())
    if len({r.n for r in found}) > 1:
        raise ValueError("vectors differ in length")
    return (found[0].n if found else 0), [r.value for r in found]


def fit_whitening(rows: DataFrame, column: str = "vector", components: int = 32) -> Whitening:
    """Learn to whiten the vectors in ``column``: as many as ``components`` directions of largest variance.

    All rows with finite numbers only are used, repeated ones each time; others are left out. Vectors
    must have one length. Sums of whole numbers are exact. Directions without variance are no
    components, so a table that is empty or holds equal vectors only has none. The Spark driver
    holds the covariance alone: as many numbers as a vector's length squared.
    """
    vectors = usable_vectors(rows, column).select(column)
    whole = vectors.schema[0].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "long" if whole else "double"
    vectors = vectors.select(F.col(column).cast(f"array<{kind}>"))
    n, sums = _summed(vectors, kind, lambda x: x.sum(axis=0))
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = np.array(sums, float) / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    size = len(sums)
    covariance = np.array(_summed(vectors, "double", products)[1]).reshape(size, size) / n
    variances, directions = principal_components((covariance + covariance.T) / 2, min(components, size))
    varied = variances > size * EPS * np.linalg.norm(covariance)
    return Whitening(n, sums, directions[:, varied], variances[varied], float(np.trace(covariance)))


def whiten(rows: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """``rows`` with usable vectors, and ``whitened array<double>`` in place of ``column``."""
    others = [F.col(f"`{c}`") for c in rows.columns if c != column]

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model.apply(_matrix(batch.column(1)))
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                whitened = pa.ListArray.from_arrays(offsets, found.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), whitened], ["others", "whitened"])

    packed = usable_vectors(rows, column).select(F.struct(*others).alias("others"), F.col(column).cast("array<double>"))
    kinds = packed.select("others", F.lit(None).cast("array<double>").alias("whitened")).schema
    return packed.mapInArrow(turn, kinds).select("others.*", "whitened")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` vectors is from the identity: its largest difference in any cell."""
    vectors = whitened.select("whitened")
    n, sums = _summed(vectors, "double", lambda x: x.sum(axis=0))
    if not n:
        return 0.0
    mean = np.array(sums) / n
    products = _summed(vectors, "double", lambda x: (x - mean).T @ (x - mean))[1]
    return float(np.abs(np.array(products).reshape(len(mean), -1) / n - np.eye(len(mean))).max(initial=0.0))
