"""Gaussian kernel densities on a fixed grid.

Rows are collapsed to (group, value, count) first. The grid (a fixed number
of points per group) is broadcast and joined on the group, and the kernel
sums are aggregated per grid point with a map-side combine, so the work is
linear in the number of distinct values and nothing is shuffled but the
partial sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def kde_on_grid(values: DataFrame, value: str, groups: list[str], params: DataFrame, points: int) -> DataFrame:
    """Density at ``points`` equally spaced x from lo to hi per group.

    ``params`` holds one row per group with columns n, h, lo and hi.
    """
    grid = params.select(
        *groups, "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).select(
        *groups, "n", "h", F.col("point").cast("int").alias("point"),
        (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / F.lit(points - 1)).alias("x"),
    )
    vc = values.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    u = (F.col("x") - F.col(value)) / F.col("h")
    joined = vc.join(F.broadcast(grid), groups) if groups else vc.crossJoin(F.broadcast(grid))
    return joined.groupBy(*groups, "point", "x", "h", "n").agg(
        (F.sum(F.col("_c") * F.exp(-0.5 * u * u)) * _INV_SQRT_2PI).alias("_k")
    ).select(*groups, "point", "x", F.col("h").alias("bandwidth"), (F.col("_k") / (F.col("n") * F.col("h"))).alias("density"), "n")
