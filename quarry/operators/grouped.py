"""Least squares for any number of groups in one pass over the rows.

Each task keeps the count, means and centred cross-products of every group it
meets. Spark merges them by group, and the tasks that hold the merged moments
solve the groups' fits, so neither rows nor matrices pass through the driver.
Merging centred moments does not suffer from large means.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.linear import complete_rows, solve_from_moments

#: Groups whose moments a task keeps before it passes them on.
OPEN_GROUPS = 10_000
MOMENTS = "n double, mean array<double>, cross array<double>"
FIT = "term string, estimate double, std_error double, t_value double, p_value double, n bigint, r2 double, adj_r2 double"


@dataclass(frozen=True)
class Moments:
    """Count, means and centred cross-products of some columns; sums and differences are those of the sets of rows."""

    n: float
    mean: np.ndarray
    cross: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> "Moments":
        mean = x.mean(axis=0)
        return cls(float(len(x)), mean, (x - mean).T @ (x - mean))

    @classmethod
    def of_row(cls, n: float, mean: list[float], cross: list[float]) -> "Moments":
        return cls(n, np.array(mean), np.reshape(cross, (len(mean), len(mean))))

    def __add__(self, other: "Moments") -> "Moments":
        n, d = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + d * (other.n / n), self.cross + other.cross + np.outer(d, d) * (self.n * other.n / n))

    def __sub__(self, part: "Moments") -> "Moments":
        """The moments of the rows that are not in a part of these rows."""
        n = self.n - part.n
        mean = self.mean + (self.mean - part.mean) * (part.n / n)
        d = part.mean - mean
        return Moments(n, mean, self.cross - part.cross - np.outer(d, d) * (n * part.n / self.n))


def moments_by(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """(key, n, mean, cross) over the rows of each group in which no column is null; null is a group, too."""
    rows = complete_rows(df, cols).select(F.col(key).alias("key"), *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    kind = rows.schema["key"].dataType.simpleString()

    def batch_of(found: dict, keys: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array(list(found), keys), pa.array([m.n for m in found.values()]), pa.array([m.mean for m in found.values()], pa.list_(pa.float64())), pa.array([m.cross.ravel() for m in found.values()], pa.list_(pa.float64()))]
        return pa.RecordBatch.from_arrays(columns, ["key", "n", "mean", "cross"])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            codes = batch.column(0).dictionary_encode(null_encoding="encode")
            code = codes.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            for value, part in zip(codes.dictionary.to_pylist(), np.split(x[order], np.cumsum(np.bincount(code))[:-1])):
                found[value] = found[value] + Moments.of(part) if value in found else Moments.of(part)
            if len(found) > OPEN_GROUPS:
                yield batch_of(found, batch.column(0).type)
                found = {}
        if found:
            yield batch_of(found, batch.column(0).type)

    def merged(table: pa.Table) -> pa.Table:
        total = None
        for row in table.select(["n", "mean", "cross"]).to_pylist():
            part = Moments.of_row(**row)
            total = part if total is None else total + part
        return pa.Table.from_batches([batch_of({table.column("key")[0].as_py(): total}, table.schema.field("key").type)])

    schema = f"key {kind}, {MOMENTS}"
    return rows.mapInArrow(of_task, schema).groupBy("key").applyInArrow(merged, schema).withColumnRenamed("key", key)


def ols_by(df: DataFrame, key: str, y: str, xs: list[str]) -> DataFrame:
    """(key, term, estimate, std_error, t_value, p_value, n, r2, adj_r2): least squares of y on xs with intercept in each group.

    A term that is constant or a linear combination of earlier terms in a group
    has no row there. Figures that are undefined, as without residual degrees
    of freedom, are null.
    """
    found = moments_by(df, key, [y, *xs]).withColumnRenamed(key, "key")
    kind = found.schema["key"].dataType.simpleString()
    clean = lambda v: float(v) if np.isfinite(v) else None

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = [], []
            for i, row in enumerate(batch.select(["n", "mean", "cross"]).to_pylist()):
                m = Moments.of_row(**row)
                fit = solve_from_moments(y, xs, int(m.n), m.mean, m.cross / m.n, True)
                rows += [(*terms, fit.n, clean(fit.r2), clean(fit.adj_r2)) for terms in fit.coefficient_rows()]
                places += [i] * fit.p
            kinds = [pa.string(), *[pa.float64()] * 4, pa.int64(), pa.float64(), pa.float64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(places, pa.int64())), *columns], ["key", *(c.split()[0] for c in FIT.split(", "))])

    return found.mapInArrow(solve, f"key {kind}, {FIT}").withColumnRenamed("key", key)
