"""Profiles and breakdowns: one scan serves many dimensions or measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import top_k
from quarry.operators.ranks import join_on, running_weight
from quarry.operators.selection import order_statistics, quantile, trimmed_means
from quarry.sources.common import stored


def by_dimensions(df: DataFrame, dims: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate once per dimension in a single scan (grouping sets).

    Returns (dimension, level, *aggs) with the level as text; a null level is
    its own group.
    """
    n = len(dims)
    grouped = df.groupingSets([[d] for d in dims], *dims).agg(F.grouping_id().alias("_gid"), *aggs)
    dim_name = F.lit(None).cast("string")
    level = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        code = (1 << n) - 1 - (1 << (n - 1 - i))
        dim_name = F.when(F.col("_gid") == code, F.lit(d)).otherwise(dim_name)
        level = F.when(F.col("_gid") == code, F.col(d).cast("string")).otherwise(level)
    agg_names = [c for c in grouped.columns if c not in dims and c != "_gid"]
    return grouped.select(dim_name.alias("dimension"), level.alias("level"), *agg_names)


def measures_long(df: DataFrame, measures: list[str], stats) -> DataFrame:
    """One row per measure from a single wide aggregate.

    ``stats(col)`` returns (name, aggregate column) pairs for one measure; the
    names are the same for every measure.
    """
    exprs = []
    names: list[str] = []
    for i, m in enumerate(measures):
        pairs = stats(F.col(m))
        names = [n for n, _ in pairs]
        exprs += [c.alias(f"_{i}_{k}") for k, (_, c) in enumerate(pairs)]
    wide = df.agg(*exprs)
    structs = [
        F.struct(F.lit(m).alias("measure"), *[F.col(f"_{i}_{k}").alias(names[k]) for k in range(len(names))])
        for i, m in enumerate(measures)
    ]
    return wide.select(F.inline(F.array(*structs)))


def missing_report(df: DataFrame, table_name: str) -> DataFrame:
    """Null count and share of every column of one table, in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("n_null")) for i, c in enumerate(df.columns)
    ]))
    return agg.select(F.lit(table_name).alias("table_name"), F.col("_rows").cast("bigint").alias("n_rows"), rows).select(
        "table_name", "column_name", "n_rows", "n_null", F.try_divide(F.col("n_null"), F.col("n_rows")).alias("null_share"),
        (F.col("n_null") > 0).alias("any_null"),
    )


def describe(df: DataFrame, measures: list[str], groups: list[str] | None = None) -> DataFrame:
    """Extended profile per measure (and group): moments, median, 10% trimmed mean,
    scaled MAD, range and standard error.

    Median, trimmed mean and MAD are exact and found by selection (see
    ``quarry.operators.selection``), so measures may have any number of values.
    Each selection reads its rows several times, so the values and their
    centres are stored before it: plans that nest df again and again would
    outgrow the driver.
    """
    g = list(groups or [])
    long = stored(df.select(*g, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures
    ])).alias("_m")).select(*g, "_m.measure", "_m.x").filter(F.col("x").isNotNull()), "describe_values")
    keys = g + ["measure"]
    median = order_statistics(long, "x", [quantile(0.5)], keys).select(*keys, F.col("q")[0].alias("median"))
    base = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.min("x").alias("min"), F.max("x").alias("max"))
    base = stored(join_on(base, median, keys), "describe_centres")
    centred = join_on(long, base.select(*keys, "mean", "median"), keys)
    mom = centred.groupBy(*keys).agg(*[F.sum(F.pow(F.col("x") - F.col("mean"), k)).alias(f"s{k}") for k in (2, 3, 4)])
    away = order_statistics(centred.withColumn("x", F.abs(F.col("x") - F.col("median"))), "x", [quantile(0.5)], keys)
    mom = join_on(mom, away.select(*keys, F.col("q")[0].alias("_mad")), keys)
    tm = trimmed_means(long, "x", keys)
    n = F.col("n").cast("double")
    m2, m3, m4 = F.col("s2") / n, F.col("s3") / n, F.col("s4") / n
    g1 = F.when(m2 > 0, m3 / F.pow(m2, 1.5))
    g2 = F.when(m2 > 0, m4 / (m2 * m2) - 3.0)
    sd = F.when(n > 1, F.sqrt(F.col("s2") / (n - 1)))
    return join_on(join_on(base, mom, keys), tm, keys).select(
        *keys, F.col("n").cast("bigint").alias("n"), "mean", sd.alias("sd"), "median", "trimmed",
        (F.lit(1.4826) * F.col("_mad")).alias("mad"), "min", "max", (F.col("max") - F.col("min")).alias("range"),
        (g1 * F.pow((n - 1) / n, 1.5)).alias("skew"), ((g2 + 3.0) * F.pow(F.lit(1.0) - F.lit(1.0) / n, 2) - 3.0).alias("kurtosis"),
        (sd / F.sqrt(n)).alias("se"),
    )


def shape(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bias-corrected sample skewness and excess kurtosis per column, from one scan."""
    def stats(column: Column) -> list[tuple[str, Column]]:
        x = column.cast("double")
        return [("n", F.count(x)), ("g1", F.skewness(x)), ("g2", F.kurtosis(x)), ("v", F.var_pop(x))]

    n = F.col("n").cast("double")
    ok = (F.col("n") >= 4) & (F.col("v") > 0)
    return measures_long(df, cols, stats).select(
        F.col("measure").alias("column_name"), "n",
        F.when(ok, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)).alias("skew"),
        F.when(ok, ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))).alias("kurtosis"),
    )


def value_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Missing, distinct, interpolated quantiles, Gini mean difference and extremes per column.

    All columns are profiled from one value-count table of (column, value).
    The Gini mean difference uses sum over pairs |xi - xj| = 2 sum_k x_(k)
    (2k - n - 1), evaluated per distinct value from bucketed running counts.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("_v")).select("_v.*")
    missing = long.groupBy("column_name").agg(F.count_if(F.col("x").isNull()).alias("missing"))
    vc = long.filter(F.col("x").isNotNull()).groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("c"))
    probs = [0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95]
    base = vc.groupBy("column_name").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("distinct"), (F.sum(F.col("c") * F.col("x")) / F.sum("c")).alias("mean"))
    base = base.join(order_statistics(long, "x", [quantile(p) for p in probs], ["column_name"]).select("column_name", F.col("q").alias("_q")), "column_name")
    run = running_weight(vc, "x", ["c"], ["column_name"]).join(base.select("column_name", "n"), "column_name")
    gmd = run.groupBy("column_name").agg(
        F.sum(F.col("x") * F.col("c") * (2 * F.col("c_before") + F.col("c") - F.col("n"))).alias("_s"), F.first("n").alias("_n")
    ).select("column_name", F.when(F.col("_n") > 1, 2 * F.col("_s") / (F.col("_n") * (F.col("_n") - 1))).alias("gmd"))
    low = top_k(vc, ["column_name"], [F.col("x").asc()], 5, "_r").groupBy("column_name").agg(F.array_sort(F.collect_list("x")).alias("lowest"))
    high = top_k(vc, ["column_name"], [F.col("x").desc()], 5, "_r").groupBy("column_name").agg(F.array_sort(F.collect_list("x")).alias("highest"))
    out = missing.join(base, "column_name", "left").join(gmd, "column_name", "left").join(low, "column_name", "left").join(high, "column_name", "left")
    names = ["p05", "p10", "p25", "p50", "p75", "p90", "p95"]
    return out.select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), F.col("missing").cast("bigint"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"), "mean", "gmd",
        *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)],
        F.coalesce(F.col("lowest"), F.array().cast("array<double>")).alias("lowest"),
        F.coalesce(F.col("highest"), F.array().cast("array<double>")).alias("highest"),
    )
