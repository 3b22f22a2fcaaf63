"""Whitening of integer vectors by their leading principal components.

The components come from a block Jacobi-Davidson method. It never forms the
covariance: Spark multiplies it with a block of directions in one pass over the
centred vectors. For each component that is not exact yet, a few steps of MINRES
solve the correction equation, projected off the components known so far; the
corrections widen the subspace, and the Rayleigh-Ritz method picks the best
components in it. Exact ones are locked, until all are.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.support import materialize, slices

BLOCK = 4096
SUMMING_TASKS = 16
INNER_STEPS = 4
MAX_ROUNDS = 200
#: Residuals count as zero at this many rounding errors of the largest eigenvalue, times the root of the dimension.
ROUNDING = 16
#: Components with less variance than this share of the first have none but rounding errors.
NO_VARIANCE = 1e-11

RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Centre:
    """Number of vectors and exact sums of their entries."""

    n: int
    sums: tuple[int, ...]

    def scaled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """x less the whole part of the mean, and what is left to take off, in units of 1 / n."""
        return x - np.array([s // self.n for s in self.sums]), np.array([s % self.n for s in self.sums])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        whole, rest = self.scaled(x)
        return whole - rest / self.n


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """Sum of ``part`` over all blocks of vectors: each task adds up its blocks, and a few tasks add those sums."""

    def added(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = next(arrays, None)
        for array in arrays:
            total = total + array
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()])], ["sum"])

    of_task = lambda batches: added(part(_rows(b.column(0))) for b in slices(batches, BLOCK) if b.num_rows)
    of_sums = lambda batches: added(np.frombuffer(v, kind) for b in batches for v in b.column(0).to_pylist())
    few = vectors.select("x").mapInArrow(of_task, "sum binary").repartition(SUMMING_TASKS).mapInArrow(of_sums, "sum binary")
    return sum(np.frombuffer(row["sum"], kind) for row in few.collect())


def minres(product: Product, b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column of b, all in step with each other."""
    norm, tiny = (lambda x: np.sqrt((x * x).sum(axis=0))), np.finfo(float).tiny
    beta = norm(b)
    v, v_old = b / np.maximum(beta, tiny), np.zeros_like(b)
    x, w, w_old = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    eta, c, c_old, s, s_old = beta, np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_old
        following = norm(p)
        r0, r2, r3 = c * alpha - c_old * s * beta, s * alpha + c_old * c * beta, s_old * beta
        r1 = np.maximum(np.hypot(r0, following), tiny)
        c_old, s_old, c, s = c, s, r0 / r1, following / r1
        w_old, w = w, (v - r3 * w_old - r2 * w) / r1
        x = x + c * eta * w
        eta = -s * eta
        v_old, v, beta = v, p / np.maximum(following, tiny), following
    return x


def _new_directions(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal directions of x that the basis lacks."""
    for least in (1e-10, 0.5):  # the second turn removes the rounding errors of the first
        x = x / np.maximum(np.linalg.norm(x, axis=0), np.finfo(float).tiny)
        x = x - basis @ (basis.T @ x)
        u, size, _ = np.linalg.svd(x, full_matrices=False)
        x = u[:, size > least]
    return x[:, : len(basis) - basis.shape[1]]


def leading_components(product: Product, dimension: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with a block of columns. RuntimeError if
    the residuals do not fall to rounding errors.
    """
    rng, count = np.random.default_rng(seed), min(count, dimension)
    locked, values = np.zeros((dimension, 0)), np.zeros(0)
    basis = np.linalg.qr(rng.standard_normal((dimension, count)))[0]
    image = product(basis)
    for _ in range(MAX_ROUNDS):
        ritz, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        ritz, basis, image = ritz[::-1], basis @ turn[:, ::-1], image @ turn[:, ::-1]
        wanted = count - len(values)
        residual = image[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        exact = np.linalg.norm(residual, axis=0) <= ROUNDING * np.finfo(float).eps * np.sqrt(dimension) * max(*values[:1], ritz[0], 0)
        # Lock in order of size; a basis of the whole space leaves nothing to correct.
        done = wanted if basis.shape[1] + len(values) == dimension else int(np.argmin(np.append(exact, False)))
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            return values, locked
        known = np.hstack([locked, basis[:, done:wanted]])
        off, shift = (lambda x: x - known @ (known.T @ x)), ritz[done:wanted]
        fix = minres(lambda x: off(product(x) - x * shift), -off(residual[:, done:]), INNER_STEPS)
        basis, image = basis[:, done:], image[:, done:]
        if basis.shape[1] + fix.shape[1] > 3 * count:
            basis, image = basis[:, :count], image[:, :count]
        fix = _new_directions(np.hstack([fix, rng.standard_normal((dimension, 1))]), np.hstack([locked, basis]))
        basis, image = np.hstack([basis, fix]), np.hstack([image, product(fix)])
    raise RuntimeError("the components did not become exact")


def _whiten(vectors: DataFrame, count: int) -> DataFrame | None:
    size = F.size("x")
    n, dimension = vectors.agg(F.count(F.lit(1)), F.max(size)).first()
    centre = Centre(n, tuple(int(s) for s in _total(vectors, lambda x: x.sum(axis=0), np.int64)))
    squares = _total(vectors, lambda x: (centre(x) ** 2).sum(axis=0))
    product = lambda w: _total(vectors, lambda x: ((c := centre(x)).T @ (c @ w)).ravel()).reshape(w.shape) / n
    values, directions = leading_components(product, dimension, count)
    varied = values > NO_VARIANCE * max(values[0], 0)
    values, scaled = values[varied], directions[:, varied] / np.sqrt(values[varied])
    k = len(values)
    if not k:
        return None

    def moments(x: np.ndarray) -> np.ndarray:
        y = centre(x) @ scaled
        return np.append(y.sum(axis=0), y.T @ y)

    found = _total(vectors, moments) / n
    error = float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())
    explained = values * n / squares.sum()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK):
            x = _rows(batch.column("x")) if batch.num_rows else np.zeros((0, dimension), np.int64)
            whole, rest = centre.scaled(x)
            fits = ((whole * float(n) - rest) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(((whole * n - rest) ** 2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)), deviation.take(pa.array(each))]
                + [pa.array(c) for c in ((centre(x) @ scaled).ravel(), np.tile(explained, len(x)), np.full(len(each), error))],
                ["id", *(c.split()[0] for c in RESULT.split(", "))],
            )

    return vectors.mapInArrow(rows, f"id {vectors.schema['id'].dataType.simpleString()}, {RESULT}")


def whiten(vectors: DataFrame, count: int = 32, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """One row per vector and component, up to ``count`` components of most variance.

    ``vector_col`` is an array of bigint below 2^40 in size. The columns are the
    id; ``component``, from 1 by falling variance; ``n``, the number of vectors;
    ``deviation``, the exact sum of (n * x - S)^2 over the entries x, with S the
    entries' sums over all vectors, null if it exceeds a bigint; ``whitened``,
    the centred vector along the component, scaled to variance 1; ``explained``,
    the component's share of all variance; and ``identity_error``, the largest
    entry by which the whitened covariance differs from the identity.

    Vectors that are null or empty or hold nulls take no part. Vectors of
    different lengths are whitened apart. Components without variance are left
    out, so equal vectors, a single vector and an empty table give no rows.
    Rows that repeat an id are vectors of their own; ids may be null.
    """
    fine = F.coalesce(F.forall(vector_col, lambda x: x.isNotNull()), F.lit(False)) & (F.size(vector_col) > 0)
    written = materialize(vectors.where(fine).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("x")), "vectors")
    sizes = sorted(row[0] for row in written.select(F.size("x")).distinct().collect())
    found = [part for size in sizes if (part := _whiten(written.where(F.size("x") == size), count)) is not None]
    result = reduce(DataFrame.unionAll, found) if found else written.selectExpr("id", *(f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in RESULT.split(", "))).limit(0)
    return result.withColumnRenamed("id", id_col)
