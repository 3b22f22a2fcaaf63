"""Table operators: grouped counts and shares, panel differences and means,
re-indexing, set operations, long form and chart tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.exprs import ratio
from quarry.operators.ordering import global_rank


def share_by(df: DataFrame, keys: list[str], weight: str | None = None, digits: int = 2) -> DataFrame:
    """Percentage of the grand total per group, rounded half away from zero."""
    w = F.col(weight) if weight else F.lit(1)
    g = df.groupBy(*keys).agg(F.sum(w).alias("value"))
    total = g.agg(F.sum("value").alias("_total"))
    return g.join(F.broadcast(total), how="cross").select(*keys, "value", F.round(F.lit(100.0) * F.col("value") / F.col("_total"), digits).alias("percent"))


def ratio_by(df: DataFrame, keys: list[str], num: str, den: str) -> DataFrame:
    """Ratio of sums per group (null when the denominator sums to 0)."""
    return df.groupBy(*keys).agg(ratio(F.sum(num), F.sum(den)).alias("ratio"))


def count_where(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Conditional counts in one pass."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def column_means(df: DataFrame, cols: list[str], where: Column | None = None) -> DataFrame:
    """Long table (column_name, mean) from one aggregate."""
    rows = df.filter(where) if where is not None else df
    agg = rows.agg(*[F.avg(c).alias(f"_{i}") for i, c in enumerate(cols)])
    return agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("mean")) for i, c in enumerate(cols)])))


def basic_stats(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Mean, interpolated median, extremes and sample sd per group."""
    x = F.col(col).cast("double")
    return df.groupBy(*(by or [])).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.percentile(x, 0.5).alias("median"), F.min(x).alias("min"),
        F.max(x).alias("max"), F.stddev_samp(x).alias("sd"),
    )


def dispersion(df: DataFrame, col: str) -> DataFrame:
    """Mean, sample variance, their ratio and mean -/+ sd."""
    x = F.col(col).cast("double")
    a = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_samp(x).alias("variance"))
    return a.select("n", "mean", "variance", F.when(F.col("mean") != 0, F.col("variance") / F.col("mean")).alias("ratio"),
                    (F.col("mean") - F.sqrt("variance")).alias("low"), (F.col("mean") + F.sqrt("variance")).alias("high"))


def two_way(df: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """Sum, largest value and row count per (row, col) cell; null keys are their own cells."""
    return df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias("total"), F.max(value).alias("largest"))


def panel_diff(df: DataFrame, entity: str, order: list[str], cols: list[str]) -> DataFrame:
    """First differences of cols between consecutive rows of each entity.

    Rows are ranked with a range-partitioned global rank on (entity, order), and
    each row is joined to its predecessor by rank, so no entity is sorted in one task.
    """
    ranked = global_rank(df, [F.col(entity).asc()] + [F.col(c).asc() for c in order], "_t")
    prev = ranked.select((F.col("_t") + 1).alias("_t"), F.col(entity), *[F.col(c).alias(f"_p_{c}") for c in cols])
    j = ranked.join(prev, ["_t", entity])
    return j.select(entity, *order, *[(F.col(c) - F.col(f"_p_{c}")).alias(c) for c in cols])


def panel_demean(df: DataFrame, entity: str, cols: list[str]) -> DataFrame:
    """Subtract entity means (one grouped aggregate joined back)."""
    means = df.groupBy(entity).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    j = df.join(means, entity)
    return j.select(*[(F.col(c) - F.col(f"_m_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])


def rank_groups(df: DataFrame, key: str, value: str, how: str = "mean") -> DataFrame:
    """Aggregate per group and rank groups by the aggregate, largest first, ties by key."""
    agg = F.avg(value) if how == "mean" else F.sum(value)
    g = df.groupBy(key).agg(agg.alias("value"))
    return g.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("value").desc(), F.col(key))).cast("int"))


def reindex(df: DataFrame, key: str, labels: list[str]) -> DataFrame:
    """Listed groups in listed order; absent labels give rows of nulls."""
    spark = df.sparkSession
    order = spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(labels)], f"{key} string, position int")
    return order.join(df.withColumn(key, F.col(key).cast("string")), key, "left")


def exclude_seen(items: DataFrame, seen: DataFrame, on: list[str]) -> DataFrame:
    """Distinct items not in seen."""
    return items.distinct().join(seen.select(*on).distinct(), on, "left_anti")


def present_in(items: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Items that also occur in the other table."""
    return items.join(other.select(*on).distinct(), on, "left_semi")


def concat_tables(dfs: list[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def to_long(df: DataFrame, ids: list[str], cols: list[str], name: str = "variable", value: str = "value") -> DataFrame:
    """Wide columns to (ids..., variable, value) rows."""
    return df.unpivot(ids, cols, name, value)


def histogram(df: DataFrame, col: str, width: float, origin: float = 0.0, right: bool = False, by: list[str] | None = None) -> DataFrame:
    """Counts and densities per bin of fixed width; bins left-closed unless ``right``."""
    x = (F.col(col).cast("double") - origin) / width
    k = (F.ceil(x) - 1) if right else F.floor(x)
    g = list(by or [])
    c = df.filter(F.col(col).isNotNull()).groupBy(*g, k.cast("long").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    tot = F.sum("n").over(Window.partitionBy(*(g or [F.lit(0)])))
    return c.select(*g, "bin", (F.col("bin") * width + origin).alias("bin_low"), (F.col("bin") * width + origin + width).alias("bin_high"),
                    "n", (F.col("n") / (tot * width)).alias("density"))


def box_stats(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Interpolated quartiles, whiskers at the last values within 1.5 IQR, and outliers."""
    g = list(by or [])
    vc = df.filter(F.col(col).isNotNull()).groupBy(*g, col).agg(F.count(F.lit(1)).alias("_c"))
    q = vc.groupBy(*g).agg(F.sum("_c").alias("n"), *[F.percentile(col, p, F.col("_c")).alias(n) for p, n in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo, hi = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    j = vc.join(F.broadcast(q), g) if g else vc.join(F.broadcast(q), how="cross")
    return j.groupBy(*g, "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col(col) >= lo, F.col(col))).alias("lower_whisker"), F.max(F.when(F.col(col) <= hi, F.col(col))).alias("upper_whisker"),
        F.sum(F.when((F.col(col) < lo) | (F.col(col) > hi), F.col("_c")).otherwise(0)).alias("n_outliers"))


def trend_by(df: DataFrame, x: str, y: str, by: list[str] | None = None) -> DataFrame:
    """Least-squares line per group: n, slope, intercept, R2 and slope standard error."""
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    g = df.groupBy(*(by or [])).agg(F.regr_count(yc, xc).alias("n"), F.regr_sxx(yc, xc).alias("sxx"), F.regr_sxy(yc, xc).alias("sxy"),
                                   F.regr_syy(yc, xc).alias("syy"), F.regr_avgx(yc, xc).alias("mx"), F.regr_avgy(yc, xc).alias("my"))
    ok = F.col("sxx") > 0
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    sse = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    return g.select(*(by or []), "n", slope.alias("slope"), F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
                    F.when(ok & (F.col("syy") > 0), F.lit(1.0) - sse / F.col("syy")).alias("r2"),
                    F.when(ok & (F.col("n") > 2), F.sqrt(F.greatest(sse, F.lit(0.0)) / (F.col("n") - 2) / F.col("sxx"))).alias("slope_se"))


def time_profile(df: DataFrame, date: str, value: str, grain: str = "day", by: list[str] | None = None) -> DataFrame:
    """Count, sum, mean, min and max of a measure per period ('day', 'week', 'month', 'year' or 'weekday')."""
    period = F.date_format(date, "EEEE") if grain == "weekday" else F.date_trunc(grain, F.col(date)).cast("date")
    v = F.col(value)
    return df.groupBy(*(by or []), period.alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(v).alias("total"), F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"))


def pair_grid(df: DataFrame, cols: list[str], by: str | None = None, bins: int = 20) -> DataFrame:
    """2-D bin counts for each pair of columns on equal-width bins between each pair's extremes."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    keep = [by] if by else []
    long = df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")) for a, b in pairs
    ])).alias("_p")).select(*keep, "_p.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    edges = long.groupBy("x_col", "y_col").agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))

    def cut_bin(v, lo, hi):
        return F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((v - lo) / (hi - lo) * bins).cast("int"), F.lit(bins - 1)))

    j = long.join(F.broadcast(edges), ["x_col", "y_col"])
    return j.groupBy("x_col", "y_col", *keep, cut_bin(F.col("x"), F.col("x0"), F.col("x1")).alias("bin_x"),
                     cut_bin(F.col("y"), F.col("y0"), F.col("y1")).alias("bin_y")).agg(F.count(F.lit(1)).alias("n"))
