"""Robust locally weighted regression (LOWESS) of any number of points.

The curve is fitted at anchors along x and drawn straight between them, as is
usual for large scatter plots. Fits need sums over each anchor's neighbourhood
only; every task adds up those of its own rows for all anchors, so the driver
holds figures per anchor and per bin of x, whose numbers are bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.selection import order_statistics, quantile

#: Anchors lie at least this part of the range of x apart.
SPACING = 1 / 500
#: Bins of x in which neighbours are counted. A bin of several values counts as if all lay at its far end.
BINS = 1 << 16
BLOCK = 4096


def _curve(x: Column, at: np.ndarray, fitted: np.ndarray) -> Column:
    def along(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.interp(batch.to_numpy(zero_copy_only=False), at, fitted))

    return F.arrow_udf(along, "double")(x)


def _radius(bins: list, at: float, neighbours: int) -> float:
    """Distance from an anchor to the given number of nearest rows."""
    count, low, high = bins
    far = np.maximum(np.abs(low - at), np.abs(high - at))
    order = np.argsort(far, kind="stable")
    reached = np.searchsorted(np.cumsum(count[order]), neighbours)
    return max(float(far[order][min(reached, len(far) - 1)]), 1e-12)


def lowess(df: DataFrame, x: str, y: str, span: float = 2 / 3, rounds: int = 3) -> DataFrame:
    """(x, fitted): the smoothed value of y at each distinct x, over the rows where both are known.

    Each anchor is fitted by a line through the nearest ``span`` of all rows,
    weighted by the tricube of their distance. Then ``rounds`` times, rows far
    off the curve lose weight and the fit is repeated. Values of x closer
    together than a five-hundredth of their range are interpolated; others get
    their own fit. No rows for an empty table.
    """
    spark = df.sparkSession
    rows = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where("x is not null and y is not null")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    n, low, high = rows.agg(F.count(F.lit(1)), F.min("x"), F.max("x")).first()
    if not n:
        rows.unpersist()
        return spark.createDataFrame([], "x double, fitted double")
    place = F.floor((F.col("x") - low) / ((high - low) or 1.0) * BINS)
    found = rows.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("bin").collect()
    bins = [np.array([float(r[c]) for r in found]) for c in ("n", "low", "high")]
    at = [low]
    for value in [*bins[1], high]:
        if value - at[-1] >= (high - low) * SPACING and value > at[-1]:
            at.append(value)
    if at[-1] < high:
        at.append(high)
    at = np.array(at)
    radius = np.array([_radius(bins, a, max(int(math.floor(span * n + 1e-5)), 2)) for a in at])
    fitted, scale = None, 0.0
    for again in range(rounds + 1):
        fitted = _local_fits(rows, at, radius, fitted, scale)
        if again < rounds:
            off = rows.select(F.abs(F.col("y") - _curve(F.col("x"), at, fitted)).alias("off"))
            scale = float(order_statistics(off, "off", [quantile(0.5)]).first()["q"][0])
    values = rows.select("x").distinct()
    values = values.select("x", _curve(F.col("x"), at, fitted).alias("fitted"))
    rows.unpersist()
    return values


def _local_fits(rows: DataFrame, at: np.ndarray, radius: np.ndarray, fitted: np.ndarray | None, scale: float) -> np.ndarray:
    """The height at each anchor of a line through its neighbourhood; rows off an earlier curve weigh less."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((5, len(at)))
        for batch in batches:
            x, y = (c.to_numpy() for c in batch.columns)
            trust = np.ones(len(x))
            if fitted is not None and scale > 0:
                trust = np.maximum(1 - ((y - np.interp(x, at, fitted)) / (6 * scale)) ** 2, 0) ** 2
            for i in range(0, len(x), BLOCK):
                away = x[i : i + BLOCK, None] - at
                weight = np.maximum(1 - (np.abs(away) / radius) ** 3, 0) ** 3 * trust[i : i + BLOCK, None]
                heavy = weight * y[i : i + BLOCK, None]
                total += [weight.sum(0), (weight * away).sum(0), (weight * away * away).sum(0), heavy.sum(0), (heavy * away).sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    added = rows.mapInArrow(sums, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(5 * len(at))
    for place, value in added:
        total[place] = value
    w, wx, wxx, wy, wxy = total.reshape(5, -1)
    spread = w * wxx - wx * wx
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(np.abs(spread) < 1e-12 * np.maximum(w * wxx, 1e-300), wy / w, (wxx * wy - wx * wxy) / spread)
