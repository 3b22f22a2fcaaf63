"""Ranks and cumulative counts over ordered values without a whole-group window.

Rows are first collapsed to one row per distinct value with a weight. The
distinct values of each group are cut into range buckets at approximate
quantiles; bucket totals (a tiny table) give each bucket's offset, and a
window runs only inside one bucket. A hot value is a single row after the
collapse, so no task holds more than one bucket of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.exprs import ratio
from quarry.sources.common import stored

DEFAULT_BUCKETS = 64


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    if not keys:
        return left.crossJoin(F.broadcast(right)) if how == "inner" else left.join(F.broadcast(right), how=how)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def running_weight(counts: DataFrame, value: str, weights: list[str], groups: list[str] | None = None,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For each (group, distinct value) row add ``<w>_before``: the sum of w over
    strictly smaller values of the same group, for every weight column w."""
    g = list(groups or [])
    fracs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*g).agg(F.percentile_approx(F.col(value).cast("double"), fracs, 10 * buckets).alias("_b"))
    tagged = join_on(counts, bounds, g)
    tagged = tagged.withColumn("_bk", F.size(F.filter("_b", lambda b: b < F.col(value).cast("double")))).drop("_b")
    per_bucket = tagged.groupBy(*g, "_bk").agg(*[F.sum(w).alias(f"_bw_{w}") for w in weights])
    wb = Window.partitionBy(*(g or [F.lit(0)])).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *g, "_bk", *[F.coalesce(F.sum(f"_bw_{w}").over(wb), F.lit(0)).alias(f"_off_{w}") for w in weights]
    )
    tagged = join_on(tagged, offsets, g + ["_bk"])
    wi = Window.partitionBy(*g, "_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    for w in weights:
        tagged = tagged.withColumn(f"{w}_before", F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(wi), F.lit(0)))
    return tagged.drop("_bk", *[f"_off_{w}" for w in weights])


def value_counts(df: DataFrame, value: str, groups: list[str] | None = None, name: str = "c") -> DataFrame:
    g = list(groups or [])
    return df.filter(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias(name))


def average_ranks(df: DataFrame, value: str, groups: list[str] | None = None, name: str = "rank") -> DataFrame:
    """Rank of each distinct value (1..n, ties averaged), one row per value."""
    vc = value_counts(df, value, groups)
    ranked = running_weight(vc, value, ["c"], groups)
    return ranked.select(*(groups or []), value, "c", (F.col("c_before") + (F.col("c") + 1) / 2.0).alias(name))


def auc_from_scores(df: DataFrame, label: str, score: str, groups: list[str] | None = None) -> DataFrame:
    """Area under the ROC curve per group, ties counting one half (rank-sum form); null with one class only."""
    g = list(groups or [])
    counts = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*g, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    # Stored, as the running counts read them several times and scores may be costly.
    r = running_weight(stored(counts, "score_counts"), score, ["neg"], g)
    return r.groupBy(*g).agg(
        ratio(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)), F.sum("pos") * F.sum("neg")).alias("auc"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
    )


def roc_points(df: DataFrame, label: str, score: str) -> DataFrame:
    """True and false positive rates at every distinct score, plus the (0, 0) point."""
    counts = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    r = running_weight(counts, score, ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("_tot_pos"), F.sum("neg").alias("_tot_neg"))
    pts = r.crossJoin(F.broadcast(totals)).select(
        F.col(score).cast("double").alias("threshold"),
        ratio(F.col("_tot_pos") - F.col("pos_before"), F.col("_tot_pos")).alias("tpr"),
        ratio(F.col("_tot_neg") - F.col("neg_before"), F.col("_tot_neg")).alias("fpr"),
    )
    origin = totals.select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"))
    return pts.unionByName(origin)
