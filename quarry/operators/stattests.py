"""Hypothesis tests and correlations as grouped aggregates.

Every test is one aggregate of counts and moments (partial aggregation on
the map side); statistics are column arithmetic on the aggregated rows, and
p-values come from the Arrow-batched distribution functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.distributions import (
    chi2_upper_col,
    f_upper_col,
    t_quantile_col,
    t_two_sided_col,
    t_upper_col,
)
from quarry.functions.exprs import ratio


def one_sample_t(df: DataFrame, col: str, mu: float, level: float = 0.95) -> DataFrame:
    """Two-sided one-sample t test of the mean of col against mu, with interval."""
    x = F.col(col).cast("double")
    agg = df.filter(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd")
    )
    se = F.col("sd") / F.sqrt(F.col("n").cast("double"))
    dfree = F.col("n") - 1
    q = t_quantile_col(F.lit(1.0 - (1.0 - level) / 2.0), dfree.cast("double"))
    return agg.select(
        F.lit(float(mu)).alias("mu"), "n", "mean", "sd",
        ratio(F.col("mean") - F.lit(mu), se).alias("t"), dfree.cast("bigint").alias("df"),
    ).select(
        "*",
        t_two_sided_col(F.col("t"), F.col("df").cast("double")).alias("p_value"),
    ).select(
        "mu", "n", "mean", "sd", "t", "df", "p_value",
        (F.col("mean") - q * F.col("sd") / F.sqrt(F.col("n").cast("double"))).alias("ci_low"),
        (F.col("mean") + q * F.col("sd") / F.sqrt(F.col("n").cast("double"))).alias("ci_high"),
    )


def welch_moments(value: Column, in_a: Column, in_b: Column) -> list[Column]:
    """Aggregates of a two-group comparison over non-null values."""
    va = F.when(in_a & value.isNotNull(), value.cast("double"))
    vb = F.when(in_b & value.isNotNull(), value.cast("double"))
    return [
        F.count(va).alias("n_a"), F.count(vb).alias("n_b"),
        F.avg(va).alias("mean_a"), F.avg(vb).alias("mean_b"),
        F.var_samp(va).alias("var_a"), F.var_samp(vb).alias("var_b"),
    ]


def welch_columns(alternative: str = "two-sided") -> list[Column]:
    """t, Welch-Satterthwaite df and p from the columns of ``welch_moments``."""
    sa = F.col("var_a") / F.col("n_a")
    sb = F.col("var_b") / F.col("n_b")
    valid = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.when(valid, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(sa + sb))
    dfree = F.when(valid, (sa + sb) * (sa + sb) / (sa * sa / (F.col("n_a") - 1) + sb * sb / (F.col("n_b") - 1)))
    if alternative == "two-sided":
        p = t_two_sided_col(t, dfree)
    elif alternative == "less":
        p = t_upper_col(-t, dfree)
    else:
        p = t_upper_col(t, dfree)
    return [t.alias("t"), dfree.alias("df"), F.when(valid, p).alias("p_value")]


def one_way_anova(df: DataFrame, y: str, group: str, source_name: str | None = None) -> DataFrame:
    """Between and within sums of squares, F and its upper-tail p-value.

    Group moments are aggregated first; the grand mean and the sums of
    squares come from a second, tiny aggregate over the groups.
    """
    rows = df.filter(F.col(y).isNotNull() & F.col(group).isNotNull())
    g = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(y).cast("double")).alias("m"), F.var_pop(F.col(y).cast("double")).alias("v")
    )
    tot = g.agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("n") * F.col("m")).alias("snm"), F.sum(F.col("n") * F.col("m") * F.col("m")).alias("snmm"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"),
    )
    base = tot.select(
        "n", "k", F.greatest(F.col("snmm") - ratio(F.col("snm") * F.col("snm"), F.col("n")), F.lit(0.0)).alias("ssb"), "ssw",
    )
    msb = ratio(F.col("ssb"), F.col("k") - 1)
    msw = ratio(F.col("ssw"), F.col("n") - F.col("k"))
    fval = ratio(msb, msw)
    between = base.select(
        F.lit(source_name or group).alias("source"), (F.col("k") - 1).cast("bigint").alias("df"),
        F.col("ssb").alias("sum_sq"), ratio(F.col("ssb"), F.col("k") - 1).alias("mean_sq"),
        fval.alias("f_value"),
        f_upper_col(fval, (F.col("k") - 1).cast("double"), (F.col("n") - F.col("k")).cast("double")).alias("p_value"),
    )
    within = base.select(
        F.lit("Residuals").alias("source"), (F.col("n") - F.col("k")).cast("bigint").alias("df"),
        F.col("ssw").alias("sum_sq"), ratio(F.col("ssw"), F.col("n") - F.col("k")).alias("mean_sq"),
        F.lit(None).cast("double").alias("f_value"), F.lit(None).cast("double").alias("p_value"),
    )
    return between.unionByName(within)


def correlation_matrix(df: DataFrame, cols: list[str], min_n: int = 2) -> DataFrame:
    """Pearson r for every ordered pair with pairwise deletion of nulls.

    Pairwise moments are matrix products of the null mask and the zero-filled
    values, so one Arrow pass computes all pairs: n = M'M, sums S = X'M,
    squares Q = (X*X)'M and cross-products P = X'X, taken about the column
    means to avoid cancellation. r is null when either column is constant over
    the pair's rows or fewer than ``min_n`` rows remain.
    """
    import numpy as np

    from quarry.operators.gram import batch_sums

    k = len(cols)
    row = df.agg(*[F.avg(F.col(c).cast("double")) for c in cols]).collect()[0]
    shift = np.array([0.0 if v is None else float(v) for v in row])

    def fn(x):
        m = (~np.isnan(x)).astype(float)
        z = np.where(np.isnan(x), 0.0, x - shift)
        return np.concatenate([(m.T @ m).ravel(), (z.T @ m).ravel(), ((z * z).T @ m).ravel(), (z.T @ z).ravel()])

    v = batch_sums(df, cols, fn, 4 * k * k)
    n, sx, qx, pxy = (v[i * k * k:(i + 1) * k * k].reshape(k, k) for i in range(4))
    out = []
    for i in range(k):
        for j in range(k):
            nij = n[i, j]
            r = None
            if nij >= min_n:
                # S[a, b] is the sum of column a over rows where b is present.
                cxy = pxy[i, j] - sx[i, j] * sx[j, i] / nij
                cxx = qx[i, j] - sx[i, j] ** 2 / nij
                cyy = qx[j, i] - sx[j, i] ** 2 / nij
                if cxx > 1e-12 * max(qx[i, j], 1e-300) and cyy > 1e-12 * max(qx[j, i], 1e-300):
                    r = 1.0 if i == j else float(max(-1.0, min(1.0, cxy / math.sqrt(cxx * cyy))))
            out.append((cols[i], cols[j], int(round(nij)), r))
    return df.sparkSession.createDataFrame(out, "row_var string, col_var string, n bigint, r double")


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """r, r^2, t on n - 2 df, two-sided p and the 95% Fisher-z interval."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    agg = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxy(ys, xs).alias("sxy"), F.regr_sxx(ys, xs).alias("sxx"), F.regr_syy(ys, xs).alias("syy")
    )
    return pearson_from_moments(agg)


def correlation_t(r: Column, n: Column) -> Column:
    """t statistic of a correlation on n - 2 degrees of freedom; null for a perfect one, whose p-value is 0."""
    return r * F.sqrt(ratio(n - 2, F.lit(1.0) - r * r))


def pearson_from_moments(agg: DataFrame, z975: float = 1.959964) -> DataFrame:
    ok = (F.col("n") >= 4) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    base = agg.select(F.col("n").cast("bigint").alias("n"), r.alias("r"))
    t = correlation_t(F.col("r"), F.col("n"))
    z = F.atanh(F.col("r"))
    half = ratio(F.lit(z975), F.sqrt(F.greatest(F.col("n") - 3, F.lit(0)).cast("double")))
    return base.select(
        "n", "r", (F.col("r") * F.col("r")).alias("r2"), t.alias("t"),
        F.when(F.col("r").isNotNull(), F.col("n") - 2).cast("bigint").alias("df"),
    ).select(
        "n", "r", "r2", "t", "df",
        F.when(F.abs("r") == 1, 0.0).otherwise(t_two_sided_col(F.col("t"), F.col("df").cast("double"))).alias("p_value"),
        F.tanh(z - half).alias("ci_low"), F.tanh(z + half).alias("ci_high"),
    )


def chi2_upper(stat: Column, dof: Column) -> Column:
    return chi2_upper_col(stat, dof)
