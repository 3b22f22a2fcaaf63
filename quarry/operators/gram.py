"""Partial sums of matrix products, one row per partition, summed by Spark.

Each task turns its Arrow batches into a NumPy matrix and reduces it to a
fixed-length vector (counts, sums, cross-products, gradients); Spark then
adds the per-partition vectors. The work is a BLAS product per batch and the
shuffle carries one small row per partition, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def batch_sums(df: DataFrame, cols: list[str], fn: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum ``fn(X)`` over all batches, X the rows of ``cols`` as float64 (null as NaN)."""
    names = [f"s{k}" for k in range(width)]
    schema = StructType([StructField(n, DoubleType()) for n in names])
    arrow_schema = pa.schema([pa.field(n, pa.float64()) for n in names])
    k = len(cols)

    def run(batches):
        acc = np.zeros(width)
        for b in batches:
            if b.num_rows == 0:
                continue
            x = np.empty((b.num_rows, k))
            for i in range(k):
                x[:, i] = b.column(i).to_numpy(zero_copy_only=False)
            acc += fn(x)
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.float64()) for v in acc], schema=arrow_schema)

    sel = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    partial = sel.mapInArrow(run, schema)
    row = partial.agg(*[F.sum(n).alias(n) for n in names]).collect()[0]
    return np.array([0.0 if v is None else float(v) for v in row])


def upper(m: np.ndarray) -> np.ndarray:
    return m[np.triu_indices(m.shape[0])]


def from_upper(v: np.ndarray, k: int) -> np.ndarray:
    m = np.zeros((k, k))
    m[np.triu_indices(k)] = v
    return m + np.triu(m, 1).T


def shifted_moments(df: DataFrame, cols: list[str], shift: np.ndarray | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """n, means and population covariance of the complete rows of ``cols``.

    Cross-products are taken about a shift (the column means from a first,
    cheap aggregate) so that the covariance does not suffer from cancellation.
    """
    k = len(cols)
    if shift is None:
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        row = df.filter(cond).agg(*[F.avg(F.col(c).cast("double")) for c in cols]).collect()[0]
        shift = np.array([0.0 if v is None else float(v) for v in row])
    c0 = np.asarray(shift, dtype=float)

    def fn(x):
        x = x[~np.isnan(x).any(axis=1)] - c0
        return np.concatenate([[len(x)], x.sum(axis=0), upper(x.T @ x)])

    v = batch_sums(df, cols, fn, 1 + k + k * (k + 1) // 2)
    n = int(round(v[0]))
    if n == 0:
        return 0, c0, np.zeros((k, k))
    d = v[1:1 + k] / n
    cov = from_upper(v[1 + k:], k) / n - np.outer(d, d)
    return n, c0 + d, cov


def raw_moments(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """n, sums and raw cross-products of the complete rows of ``cols``."""
    k = len(cols)

    def fn(x):
        x = x[~np.isnan(x).any(axis=1)]
        return np.concatenate([[len(x)], x.sum(axis=0), upper(x.T @ x)])

    v = batch_sums(df, cols, fn, 1 + k + k * (k + 1) // 2)
    return int(round(v[0])), v[1:1 + k], from_upper(v[1 + k:], k)
