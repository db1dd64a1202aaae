"""Whitening embeddings: projecting them on their main directions of variance, each scaled to variance 1.

The directions are the leading eigenvectors of the covariance, which is never formed. A block of
directions is multiplied by it in one pass over all vectors, each worker with its share. A
polynomial of such products (Chebyshev's, by its recurrence) leaves little of the directions with
less variance. What is left is made orthogonal and turned to its own main axes (Rayleigh-Ritz),
until the products of these axes show that they are eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root

_ROWS = 4096  # vectors in a block
_FLAT = 1e-12  # directions with a smaller share of the largest variance count as having none


@dataclass
class Whitening:
    """``sums`` has the exact sum of each dimension over ``n`` vectors; ``directions`` a column, ``variances``
    an entry, for each main direction; ``total`` is the variance of all directions together."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        return (self.variances / self.total).tolist()


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    """A row for each vector; shorter ones end with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size, values = np.asarray(vectors.value_lengths()), np.asarray(vectors.flatten())
    if (size == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(size), width), dtype=np.int64)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = values
    return out


class _Blocks:
    """Vectors of whole numbers, stored as matrices, with their sums; multiplies by their covariance."""

    def __init__(self, vectors: DataFrame, vector: str):
        checkpoint_root(vectors.sparkSession)
        rows = vectors.select(F.col(f"`{vector}`").alias("vector")).filter("vector is not null")
        self.n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        self.width = width

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = [_rows(batch.column(0).slice(i, _ROWS), width) for i in range(0, batch.num_rows, _ROWS)]
                sums = [pa.array(p.sum(axis=0)) for p in parts]
                data = pa.array([p.astype("<i8").tobytes() for p in parts], pa.binary())
                yield pa.RecordBatch.from_arrays([data, pa.array([s.to_pylist() for s in sums], pa.list_(pa.int64()))], names=["data", "sums"])

        blocks = rows.mapInArrow(pack, "data binary, sums array<long>").checkpoint()
        self._blocks = blocks.select("data")
        sums = blocks.select(F.posexplode("sums").alias("i", "x")).groupBy("i").agg(F.sum("x")).collect()
        self.sums = np.zeros(width, dtype=np.int64)
        for i, x in sums:
            self.sums[i] = x

    def _total(self, part, size: int) -> np.ndarray:
        """The sum over all blocks of ``part(centred block)``, an array of ``size`` numbers."""
        n, sums, width = self.n, self.sums, self.width

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for data in batch.column(0):
                    block = np.frombuffer(data.as_buffer(), dtype="<i8").reshape(-1, width)
                    total += part((n * block - sums) / n).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["i", "x"])

        out = np.zeros(size)
        for i, x in self._blocks.mapInArrow(add, "i long, x double").groupBy("i").agg(F.sum("x")).collect():
            out[i] = x
        return out

    def variance(self) -> float:
        """The trace of the covariance."""
        return float(self._total(lambda rows: np.array([np.vdot(rows, rows)]), 1)[0]) / max(self.n, 1)

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``, in one pass over the vectors."""
        return self._total(lambda rows: rows.T @ (rows @ block), block.size).reshape(block.shape) / self.n


def _least_variance(blocks: _Blocks, random: np.random.Generator, steps: int = 8) -> float:
    """About the smallest eigenvalue, from a few products with one vector (Lanczos)."""
    basis = np.zeros((blocks.width, 0))
    next_one, tri, length = random.standard_normal(blocks.width), np.zeros((steps, steps)), 0.0
    for i in range(min(steps, blocks.width)):
        basis = np.column_stack([basis, next_one / np.linalg.norm(next_one)])
        next_one = blocks.times(basis[:, -1:])[:, 0]
        tri[i, i] = basis[:, -1] @ next_one
        for _ in range(2):
            next_one = next_one - basis @ (basis.T @ next_one)
        length = np.linalg.norm(next_one)
        if length <= 1e-9 * tri[0, 0]:
            break
        if i + 1 < steps:
            tri[i, i + 1] = tri[i + 1, i] = length
    size = basis.shape[1]
    values, vectors = np.linalg.eigh(tri[:size, :size])
    return max(0.0, values[0] - length * abs(vectors[-1, 0]))


def _filtered(blocks: _Blocks, q: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``q``: small where variances lie from ``low`` to ``high``."""
    middle, half = (high + low) / 2, max((high - low) / 2, 1e-6 * top)
    growth = np.arccosh(max((top - middle) / half, 1 + 1e-6))
    degree = int(np.clip(np.log(1e10) / growth, 1, 12))  # more would drown small directions in rounding errors
    before, now = q, (blocks.times(q) - middle * q) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (blocks.times(now) - middle * now) / half - before
    return now


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 32, spare: int = 16, tolerance: float = 1e-13) -> Whitening:
    """The ``components`` main directions of all ``vectors`` (arrays of whole numbers, not null), or as many as
    have any variance.

    ``spare`` more directions are followed, so that the last ones wanted are told apart from the rest. A
    direction counts as found when its product differs from its multiple by ``tolerance`` of the largest
    variance, or by so little that only rounding is left. The driver holds a few blocks of dimensions by
    directions, never vectors. Null vectors are left out, shorter ones end with zeros, repeated rows
    count each, and an empty table gives no direction. Sums of n times an entry must fit in 64 bits.
    """
    blocks, random = _Blocks(vectors, vector), np.random.default_rng(7)
    total = blocks.variance() if blocks.n and blocks.width else 0.0
    if total == 0:
        return Whitening(blocks.n, blocks.sums, np.zeros((blocks.width, 0)), np.zeros(0), total, 0.0)
    size = min(blocks.width, components + spare)
    q = np.linalg.qr(random.standard_normal((blocks.width, size)))[0]
    low, before = None, np.inf
    while True:
        product = blocks.times(q)
        small = q.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        wanted = slice(0, min(components, size))
        off = np.linalg.norm(product[:, wanted] - q[:, wanted] * values[wanted], axis=0).max() / values[0]
        if off <= tolerance or (off <= 1e-10 and off > before / 2):
            break
        before = off
        low = _least_variance(blocks, random) if low is None else low
        q = np.linalg.qr(_filtered(blocks, q, min(low, values[-1]), values[-1], values[0]))[0]
    kept = values[wanted] > _FLAT * values[0]
    directions, values = q[:, wanted][:, kept], values[wanted][kept]
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ blocks.times(scaled) - np.eye(len(values))).max()
    return Whitening(blocks.n, blocks.sums, directions, values, total, float(error))


def whiten(vectors: DataFrame, fit: Whitening, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each row with a vector: vec_id, ``deviation`` (n squared times the squared distance from the mean of
    the n fitted vectors, exact) and ``whitened``, an entry for each direction of ``fit``."""
    kept = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector")).filter("vector is not null")
    n, sums, scaled = fit.n, fit.sums, fit.directions / np.sqrt(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                off = n * _rows(part.column(1), len(sums)) - sums
                if np.square(off.astype(np.float64)).sum(axis=1).max(initial=0) < 2**62:
                    far = pa.array(np.square(off).sum(axis=1)).cast(pa.decimal128(38, 0))
                else:
                    far = pa.array([str(sum(x * x for x in row)) for row in off.tolist()]).cast(pa.decimal128(38, 0))
                found = (off / n) @ scaled
                lists = pa.ListArray.from_arrays(np.arange(len(off) + 1, dtype=np.int32) * found.shape[1], found.ravel())
                yield pa.RecordBatch.from_arrays([part.column(0), far, lists], names=["vec_id", "deviation", "whitened"])

    kind = kept.schema[0].dataType.simpleString()
    return kept.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
