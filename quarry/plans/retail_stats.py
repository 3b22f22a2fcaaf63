"""Retail correlation tests, densities, normality screen, sampling and splits."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import norm_ppf, norm_sf, t_two_sided_col
from quarry.functions.exprs import seeded_unit
from quarry.operators import stattests
from quarry.operators.density import kde_on_grid
from quarry.operators.ordering import global_rank, smallest_share
from quarry.operators.ranks import running_weight
from quarry.sources import retail as src
from quarry.sources.readers import read_table

PRICED = "sell_price IS NOT NULL AND sales IS NOT NULL"


def price_sales_pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of selling price and daily sales with t test and Fisher interval."""
    return stattests.pearson_test(src.enriched_sales(spark, data_dir), "sell_price", "sales")


def _ranks(pairs: DataFrame, col: str, name: str) -> DataFrame:
    """Average rank of each distinct value from the pair counts."""
    vc = pairs.groupBy(col).agg(F.sum("w").alias("c"))
    r = running_weight(vc, col, ["c"])
    return r.select(col, (F.col("c_before") + (F.col("c") + 1) / 2.0).alias(name))


def price_sales_spearman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation with average ranks for ties, S statistic and asymptotic p.

    Rows collapse to (price, sales) pair counts; each column's distinct values
    get their average rank from bucketed running counts; the Pearson moments
    of the ranks are then weighted sums over the pair counts.
    """
    e = src.enriched_sales(spark, data_dir).filter(PRICED).select("sell_price", "sales")
    pairs = e.groupBy("sell_price", "sales").agg(F.count(F.lit(1)).alias("w"))
    rx = _ranks(pairs, "sell_price", "rx")
    ry = _ranks(pairs, "sales", "ry")
    j = pairs.join(rx, "sell_price").join(ry, "sales")
    w = F.col("w")
    m = j.agg(
        F.sum(w).alias("n"), F.sum(w * F.col("rx")).alias("sx"), F.sum(w * F.col("ry")).alias("sy"),
        F.sum(w * F.col("rx") * F.col("rx")).alias("sxx"), F.sum(w * F.col("ry") * F.col("ry")).alias("syy"),
        F.sum(w * F.col("rx") * F.col("ry")).alias("sxy"),
    )
    n = F.col("n").cast("double")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    rho = F.when((cxx > 0) & (cyy > 0), cxy / F.sqrt(cxx * cyy))
    base = m.select(F.col("n").cast("bigint").alias("n"), rho.alias("rho"))
    t = stattests.correlation_t(F.col("rho"), F.col("n"))
    return base.select(
        "n", "rho", ((F.pow(F.col("n").cast("double"), 3) - F.col("n")) * (F.lit(1.0) - F.col("rho")) / 6.0).alias("s_statistic"),
        t.alias("t"),
    ).select("n", "rho", "s_statistic", "t", F.when(F.abs("rho") == 1, 0.0).otherwise(t_two_sided_col(F.col("t"), (F.col("n") - 2).cast("double"))).alias("p_value"))


def sales_density_by_category(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of selling price per category (Silverman's bandwidth)."""
    e = src.enriched_sales(spark, data_dir).filter(F.col("sell_price").isNotNull())
    g = ["category_of_product"]
    vc = e.groupBy(*g, "sell_price").agg(F.count(F.lit(1)).alias("c"))
    stats = vc.groupBy(*g).agg(
        F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("sell_price")) / F.sum("c")).alias("mean"),
        F.sum(F.col("c") * F.col("sell_price") * F.col("sell_price")).alias("sxx"),
        F.min("sell_price").alias("mn"), F.max("sell_price").alias("mx"),
        F.percentile("sell_price", 0.25, F.col("c")).alias("q1"), F.percentile("sell_price", 0.75, F.col("c")).alias("q3"),
    )
    n = F.col("n").cast("double")
    var = F.greatest((F.col("sxx") - n * F.col("mean") * F.col("mean")) / F.greatest(n - 1, F.lit(1.0)), F.lit(0.0))
    s = F.sqrt(var)
    h1 = F.lit(0.9) * F.least(s, (F.col("q3") - F.col("q1")) / 1.34) * F.pow(n, -0.2)
    h2 = F.lit(0.9) * s * F.pow(n, -0.2)
    h = F.when(h1 > 0, h1).when(h2 > 0, h2).otherwise(F.lit(1.0))
    params = stats.select(*g, "n", h.alias("h"), "mn", "mx").select(
        *g, "n", "h", (F.col("mn") - 3 * F.col("h")).alias("lo"), (F.col("mx") + 3 * F.col("h")).alias("hi")
    )
    d = kde_on_grid(e, "sell_price", g, params, points)
    return d.select(*g, "point", "x", "bandwidth", "density", (F.col("n") * F.col("density")).alias("count_density"))


# ---------------------------------------------------------------- normality


def _royston_w(x: np.ndarray) -> tuple[float, float]:
    """Shapiro-Wilk W and its p-value by Royston's (1992) approximation, n in 3..5000."""
    x = np.sort(x)
    n = len(x)
    if n < 3 or x[-1] == x[0]:
        return float("nan"), float("nan")
    m = np.array([norm_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = m @ m
    u = 1.0 / math.sqrt(n)
    c = m / math.sqrt(mm)
    a = c.copy()
    an = -2.706056 * u**5 + 4.434685 * u**4 - 2.071190 * u**3 - 0.147981 * u**2 + 0.221157 * u + c[-1]
    if n > 5:
        an1 = -3.582633 * u**5 + 5.682633 * u**4 - 1.752461 * u**3 - 0.293762 * u**2 + 0.042981 * u + c[-2]
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
        a[2:-2] = m[2:-2] / math.sqrt(phi)
        a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an**2)
        a[1:-1] = m[1:-1] / math.sqrt(phi)
        a[-1], a[0] = an, -an
    w = float((a @ x) ** 2 / ((x - x.mean()) @ (x - x.mean())))
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, 1.909859 * (math.asin(math.sqrt(w)) - 1.047198))
        return w, p
    ln = math.log(n)
    if n <= 11:
        gamma = 0.459 * n - 2.273
        mu = 0.5440 - 0.39978 * n + 0.025054 * n**2 - 0.0006714 * n**3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n**2 - 0.0020322 * n**3)
        z = (-math.log(gamma - math.log1p(-w)) - mu) / sigma
    else:
        mu = 0.0038915 * ln**3 - 0.083751 * ln**2 - 0.31082 * ln - 1.5861
        sigma = math.exp(0.0030302 * ln**2 - 0.082676 * ln - 0.4803)
        z = (math.log1p(-w) - mu) / sigma
    return w, norm_sf(z)


def sales_normality_screen(spark: SparkSession, data_dir: str, sample_size: int = 5000, seed: int = 42) -> DataFrame:
    """Shapiro-Wilk W per category and state segment on a repeatable sample of at most
    ``sample_size`` rows each.

    The per-segment sample is a top-n by a seeded hash, taken from the rows with
    small hashes; each bounded sample is then tested in one Arrow batch per segment.
    """
    e = src.enriched_sales(spark, data_dir).filter(F.col("sales").isNotNull())
    key = seeded_unit(seed, "date", "product_identifier", "outlet", "department_identifier", "category_of_product", "sales")
    segment = ["category_of_product", "state"]
    near = smallest_share(e.withColumn("_key", key), segment, "_key", sample_size)
    w = Window.partitionBy(*segment).orderBy("_key", "date", "product_identifier", "outlet")
    sample = near.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= sample_size).select(
        "category_of_product", "state", F.col("sales").cast("double").alias("sales")
    )

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        wv, p = _royston_w(pdf["sales"].to_numpy(dtype=float))
        return pd.DataFrame({
            "category_of_product": [pdf["category_of_product"].iloc[0]], "state": [pdf["state"].iloc[0]],
            "n": [len(pdf)], "w": [None if math.isnan(wv) else wv], "p_value": [None if math.isnan(p) else p],
        })

    return sample.groupBy("category_of_product", "state").applyInPandas(
        test, "category_of_product string, state string, n bigint, w double, p_value double"
    )


# ---------------------------------------------------------------- sampling and splits


def retail_sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, group: str | None = None, seed: int = 42) -> DataFrame:
    """Exactly min(n, m) enriched rows per group of m rows, repeatable for a seed.

    The draw orders rows by a seeded hash of their content, so it does not
    depend on partitioning. Ungrouped it is a distributed top-n; grouped it
    numbers the rows with small hashes.
    """
    e = src.enriched_sales(spark, data_dir)
    cols = ["date", "product_identifier", "outlet", "sales", "sell_price"]
    tie = ["date", "product_identifier", "outlet", "department_identifier", "category_of_product", "state", "sales"]
    key = seeded_unit(seed, *tie)
    order = [key.asc()] + [F.col(c).asc_nulls_first() for c in tie]
    if group is None:
        return e.orderBy(*order).limit(n).select(F.lit(None).cast("string").alias("group_value"), *cols)
    w = Window.partitionBy(group).orderBy("_key", *order[1:])
    return smallest_share(e.withColumn("_key", key), [group], "_key", n).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).select(
        F.col(group).cast("string").alias("group_value"), *cols
    )


def sales_stratified_split(spark: SparkSession, data_dir: str, fraction: float = 0.75, seed: int = 42) -> DataFrame:
    """75/25 train/test assignment stratified by sales quartile group.

    Exactly ceil(fraction m) rows of each stratum of m rows are training rows:
    rows are ranked within their stratum by a seeded content hash using a
    range-partitioned global rank, so no stratum is sorted in one task.
    """
    e = src.enriched_sales(spark, data_dir).filter(F.col("sales").isNotNull())
    q = e.agg(F.percentile(F.col("sales").cast("double"), [0.25, 0.5, 0.75]).alias("q"))
    s = F.col("sales")
    stratum = F.when(s <= F.col("q")[0], 1).when(s <= F.col("q")[1], 2).when(s <= F.col("q")[2], 3).otherwise(4)
    tie = ["date", "product_identifier", "outlet", "department_identifier", "category_of_product", "state", "sales"]
    tagged = e.crossJoin(F.broadcast(q)).withColumn("stratum", stratum.cast("int")).drop("q").withColumn(
        "_h", seeded_unit(seed, *tie)
    )
    ranked = global_rank(tagged, [F.col("stratum").asc(), F.col("_h").asc()] + [F.col(c).asc_nulls_first() for c in tie], "_rank",
                         n_rows=read_table(spark, data_dir, "retail_sales").count())
    sizes = tagged.groupBy("stratum").agg(F.count(F.lit(1)).alias("_m"))
    starts = sizes.select(
        "stratum", "_m",
        F.coalesce(F.sum("_m").over(Window.partitionBy(F.lit(0)).orderBy("stratum").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
    )
    j = ranked.join(F.broadcast(starts), "stratum")
    within = F.col("_rank") - F.col("_start")
    return j.select(
        "date", "product_identifier", "outlet", "sales", "stratum",
        F.when(within <= F.ceil(F.col("_m") * fraction), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )
