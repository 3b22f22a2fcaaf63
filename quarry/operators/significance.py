"""A tree that splits one numeric predictor while its association with the outcome is significant.

The rows are counted by value of the predictor, and running sums over the sorted
values are formed once. Any node is a range of values, so its sums and those on
both sides of any cut are differences of running sums. Each level of the tree is
then one pass over the values that scores every cut of every node; the driver
holds the nodes alone, whatever the number of values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_sf
from quarry.operators.ranks import running_weight
from quarry.session import job_folder

#: Count and sums of y, x, y * y, x * x and x * y, taken about the means.
SUMS = ["n", "y", "x", "yy", "xx", "xy"]
NODE = "node bigint, depth int, low double, high double, n bigint, mean double, statistic double, p_value double, split_at double, is_leaf boolean"


def significance_tree(df: DataFrame, x: str, y: str, alpha: float = 0.05, min_split: int = 20, min_bucket: int = 7, max_depth: int = 6) -> DataFrame:
    """One row per node of a tree for y on x, over the rows where both are known.

    A node of n rows tests (n - 1) * r^2 against the chi-square law on one
    degree of freedom. While that is significant, it splits after the value
    whose two sides differ most in standardised mean, the smallest of equal
    ones; node k has the children 2 k and 2 k + 1. ``low`` and ``high`` are the
    smallest and largest value of x in a node. No rows for an empty table.
    """
    spark = df.sparkSession
    rows = df.select(F.col(x).cast("double").alias("v"), F.col(y).cast("double").alias("w")).where("v is not null and w is not null")
    size, mean_v, mean_w = rows.agg(F.count(F.lit(1)), F.avg("v"), F.avg("w")).first()
    if not size:
        return spark.createDataFrame([], NODE)
    a, b = F.col("v") - mean_v, F.col("w") - mean_w
    counted = rows.groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.sum(b).alias("y"), F.sum(a).alias("x"), F.sum(b * b).alias("yy"), F.sum(a * a).alias("xx"), F.sum(a * b).alias("xy"))
    running = running_weight(counted, "v", SUMS).select("v", *[(F.col(f"{s}_before") + F.col(s)).cast("double").alias(s) for s in SUMS])
    path = job_folder(spark, "significance_tree") + "/running_sums"
    running.write.parquet(path)
    running = spark.read.parquet(path)
    end = running.orderBy(F.desc("v")).first()
    found, level = [], [(1, -math.inf, math.inf, dict.fromkeys(SUMS, 0.0), {s: end[s] for s in SUMS})]
    for depth in range(max_depth + 1):
        tested = [(node, above, upto, before, {s: last[s] - before[s] for s in SUMS}) for node, above, upto, before, last in level]
        known = {}
        for node, _, _, _, t in tested:
            n = t["n"]
            vx, vy = t["xx"] - t["x"] ** 2 / n, t["yy"] - t["y"] ** 2 / n
            varies = vx > 1e-12 * t["xx"] and vy > 1e-12 * t["yy"]
            statistic = (n - 1) * (t["xy"] - t["x"] * t["y"] / n) ** 2 / (vx * vy) if varies else 0.0
            known[node] = (vy, statistic, float(chi2_sf(statistic, 1)) if varies else 1.0)
        # The nodes of a level lie apart; each value belongs to the last node that begins below it.
        nodes = F.array(*[F.struct(F.lit(node).cast("bigint").alias("node"), F.lit(above).alias("above"), F.lit(upto).alias("upto"), F.lit(known[node][0]).alias("vy"), *[F.lit(before[s]).alias(f"b_{s}") for s in ("n", "y")], *[F.lit(t[s]).alias(f"t_{s}") for s in ("n", "y")]) for node, above, upto, before, t in tested])
        own = F.get(F.filter(nodes, lambda r: (r["above"] < F.col("v")) & (F.col("v") <= r["upto"])), 0)
        left, whole = F.col("n") - F.col("own.b_n"), F.col("own.t_n")
        gap = F.col("y") - F.col("own.b_y") - left * F.col("own.t_y") / whole
        score = F.when((left >= min_bucket) & (whole - left >= min_bucket), gap * gap * whole / (left * (whole - left)))
        cut = F.max(F.when(score.isNotNull(), F.struct(score.alias("score"), (-F.col("v")).alias("v"), *[F.col(s) for s in SUMS])))
        cuts = {r["node"]: r for r in running.withColumn("own", own).where("own is not null").groupBy("own.node").agg(F.min("v").alias("low"), F.max("v").alias("high"), cut.alias("cut")).collect()}
        following = []
        for node, above, upto, before, t in tested:
            _, statistic, p = known[node]
            best = cuts[node]["cut"]
            splits = p < alpha and t["n"] >= min_split and depth < max_depth and best is not None
            at = -best["v"] if splits else None
            found.append((node, depth, cuts[node]["low"], cuts[node]["high"], int(round(t["n"])), mean_w + t["y"] / t["n"], statistic, p, at, not splits))
            if splits:
                middle, last = {s: best[s] for s in SUMS}, {s: before[s] + t[s] for s in SUMS}
                following += [(2 * node, above, at, before, middle), (2 * node + 1, at, upto, middle, last)]
        level = following
        if not level:
            break
    return spark.createDataFrame(found, NODE)
