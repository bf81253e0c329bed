"""Whitening of embeddings: uncorrelated components of unit deviation.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors X. Distributed products with X and with its transpose alternate, some
directions at a time; the vectors themselves are only read, and what reaches the
driver are matrices as wide as a vector is long. All directions found so far are
orthogonalised against each other, and the singular values of the small
bidiagonal matrix give the components and their deviations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.batches import schema_with, with_columns
from cellpulse.session import materialize

# Directions in one product, so that a few passes over the vectors find all components.
DIRECTIONS = 16
# A deviation below this part of the largest one counts as none.
NO_DEVIATION = 1e-7
CONVERGED = 1e-13
# Tasks that add up the matrices of all others.
SUMS = 8


@dataclass
class Whitening:
    """Components of ``rows`` distinct vectors, by falling deviation.

    ``base`` + ``rest`` is the mean; for whole numbers ``base`` is whole too, so that
    centring loses nothing. ``explained`` is each component's part of the total variance.
    """

    rows: int
    sums: np.ndarray
    base: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.base) - self.rest

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / self.deviations


def usable(column: str) -> Column:
    """Vectors that are there and hold finite numbers only."""
    def finite(x):
        x = x.cast("double")
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(column, finite), F.lit(False))


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def summed(rows: DataFrame, column: str, part, shape: tuple, kind: type = np.float64) -> np.ndarray:
    """``part`` of all vectors, added up on the cluster.

    Each task hands on one matrix. A few more tasks add those up, so that the
    driver gets ``SUMS`` matrices at most, however many tasks there were.
    """
    def add(batches):
        total = np.zeros(shape, kind)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch.column(0), shape[0]))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def together(batches):
        total = np.zeros(shape, kind)
        for batch in batches:
            for held in batch.column(0).to_pylist():
                total += np.frombuffer(held, kind).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = rows.select(column).mapInArrow(add, "total binary").repartition(SUMS).mapInArrow(together, "total binary")
    return sum((np.frombuffer(r.total, kind).reshape(shape) for r in parts.collect()), np.zeros(shape, kind))


def products(rows: DataFrame, column: str, centred, known: np.ndarray, new: np.ndarray):
    """With T = X [known, new]: T's products with itself, and Xᵀ times the columns of ``new``."""
    dims, width = new.shape
    both = np.column_stack([known, new])
    side = both.shape[1]

    def part(vectors):
        vectors = centred(vectors)
        ahead = vectors @ both
        out = np.zeros((dims, -(-side * side // dims) + width))
        inner = (ahead.T @ ahead).ravel()
        out[:, :-width].flat[:len(inner)] = inner
        out[:, -width:] = vectors.T @ ahead[:, -width:]
        return out

    found = summed(rows, column, part, (dims, -(-side * side // dims) + width))
    return found[:, :-width].ravel()[:side * side].reshape(side, side), found[:, -width:]


def orthonormal(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal base of what ``new`` adds to the orthonormal columns ``known``."""
    size = np.linalg.norm(new, 2) if new.size else 0.0
    for _ in range(2):
        new = new - known @ (known.T @ new)
    left, values, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, values > NO_DEVIATION * size]
    left = left - known @ (known.T @ left)
    return np.linalg.qr(left)[0]


def bidiagonalise(rows: DataFrame, column: str, centred, dims: int, wanted: int, width: int):
    """(components, singular values) of the centred vectors, at least ``wanted`` if there are as many.

    Right directions V are kept as they are. Left directions are U = X W, so only W
    is kept and no value per vector has to be stored.
    """
    right = np.linalg.qr(np.random.default_rng(7).normal(size=(dims, min(width, dims))))[0]
    held, small = np.zeros((dims, 0)), np.zeros((0, 0))
    left, back = np.zeros((dims, 0)), np.zeros((dims, 0))
    while right.shape[1]:
        known, add = left.shape[1], right.shape[1]
        # Xv: what U does not hold yet becomes new left directions. The second round
        # removes what rounding left over in the first.
        weights, over = right, np.zeros((known, add))
        factor = np.eye(add)
        for _ in range(2):
            inner, turned = products(rows, column, centred, left, weights)
            shared = inner[:known, known:]
            values, base = np.linalg.eigh(inner[known:, known:] - shared.T @ shared)
            top = max(values[-1], small.max(initial=0) ** 2, 0)
            base, values = base[:, values > top * NO_DEVIATION ** 2], values[values > top * NO_DEVIATION ** 2]
            over = over + shared @ factor
            weights = (weights - left @ shared) @ base / np.sqrt(values)
            turned = (turned - back @ shared) @ base / np.sqrt(values)
            factor = np.sqrt(values)[:, None] * base.T @ factor
            if not len(values):
                break
        held = np.column_stack([held, right])
        small = np.block([[small, over], [np.zeros((len(factor), small.shape[1])), factor]])
        # Xᵀu: what V does not hold yet becomes the next right directions.
        left, back = np.column_stack([left, weights]), np.column_stack([back, turned])
        first, values, turn = np.linalg.svd(small, full_matrices=False)
        right = orthonormal(turned, held)
        open_part = np.linalg.norm(right.T @ turned @ first[known:, :wanted], axis=0)
        if len(values) >= wanted and (open_part <= CONVERGED * values[0]).all():
            break
    return held @ turn.T, values


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 16,
                  directions: int = DIRECTIONS) -> Whitening:
    """Fit on all distinct vectors; each counts once, however often it comes.

    Vectors that are null or hold null or non-finite entries are left out, and so are
    those that are not as long as most (the longer ones if two lengths are equally
    common). Components without deviation are left out, so there may be fewer than
    asked for, and none if the table is empty or has one distinct vector. Vectors
    of whole numbers are centred exactly.
    """
    good = vectors.select(F.col(column).alias("vector")).where(usable(column))
    sizes = good.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = sizes.dims if sizes else 0
    if not dims:
        none = np.zeros(0)
        return Whitening(0, none, none, none, np.zeros((0, 0)), none, none)
    rows = materialize(good.where(F.size("vector") == dims).distinct(), "vectors")
    n = rows.count()
    whole = rows.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = np.int64 if whole else np.float64
    sums = summed(rows, "vector", lambda x: x.sum(axis=0, dtype=kind), (dims,), kind)
    base = sums // n if whole else sums / n
    rest = (sums - base * n) / n
    model = Whitening(n, sums, base, rest, np.zeros((dims, 0)), np.zeros(0), np.zeros(0))
    total = summed(rows, "vector", lambda x: (model.centred(x) ** 2).sum(axis=0), (dims,)).sum()
    found, values = bidiagonalise(rows, "vector", model.centred, dims, min(components, dims), directions)
    keep = values[:components] > NO_DEVIATION * values[:1]
    values = values[:components][keep]
    model.components = found[:, :components][:, keep]
    model.deviations = values / np.sqrt(n)
    model.explained = values ** 2 / total
    return model


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Replace each vector by ``whitened``, its value for every component.

    Vectors that could not have been fitted are left out; other columns and repeated rows stay.
    """
    dims, width = len(model.sums), len(model.deviations)
    rows = vectors.drop(*[c for c in ["whitened"] if c != column]).where(usable(column) & (F.size(column) == dims))
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            values = shared.value.whiten(matrix(batch.column(column), dims)) if batch.num_rows else np.zeros((0, width))
            offsets = pa.array(np.arange(len(values) + 1) * width, pa.int32())
            yield with_columns(batch, drop=(column,),
                               whitened=pa.ListArray.from_arrays(offsets, pa.array(values.ravel())))

    return rows.mapInArrow(run, schema_with(rows, "whitened array<double>", drop=(column,)))


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the distinct vectors, whitened, is from the identity at most."""
    width = len(model.deviations)
    if not width:
        return 0.0
    rows = vectors.where(usable(column) & (F.size(column) == len(model.sums))).select(column).distinct()
    dims = len(model.sums)

    def part(x):
        new = np.column_stack([model.whiten(x), np.ones(len(x))])
        out = np.zeros((dims, -(-(width + 1) ** 2 // dims)))
        out.flat[:(width + 1) ** 2] = (new.T @ new).ravel()
        return out

    inner = summed(rows, column, part, (dims, -(-(width + 1) ** 2 // dims))).ravel()[:(width + 1) ** 2]
    inner = inner.reshape(width + 1, width + 1) / model.rows
    covariance = inner[:-1, :-1] - np.outer(inner[-1, :-1], inner[-1, :-1])
    return float(np.abs(covariance - np.eye(width)).max())
