"""Feature preparation: column choice, flags, bins, levels, dummies, products,
imputation, standardisation and repeatable splits and samples."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.functions.exprs import seeded_unit
from quarry.operators.ordering import global_rank


def select_columns(df: DataFrame, dtype: str | None = None, pattern: str | None = None, positions: list[int] | None = None) -> DataFrame:
    """Columns chosen by type ('numeric' or a simple type name), name pattern or 1-based position."""
    fields = list(df.schema.fields)
    if positions is not None:
        fields = [fields[p - 1] for p in positions]
    if dtype == "numeric":
        fields = [f for f in fields if isinstance(f.dataType, NumericType)]
    elif dtype is not None:
        fields = [f for f in fields if f.dataType.simpleString() == dtype]
    if pattern is not None:
        fields = [f for f in fields if re.search(pattern, f.name)]
    return df.select(*[f.name for f in fields])


def complete_rows(df: DataFrame, cols: list[str], invert: bool = False) -> DataFrame:
    """Rows with no null in cols, or with at least one when ``invert``."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return df.filter(~ok if invert else ok)


def cohorts(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule a row satisfies, else null."""
    expr = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def row_sum(cols: list[str], skip_nulls: bool = False) -> Column:
    """Sum across columns; nulls propagate unless skipped (then they count 0)."""
    parts = [F.coalesce(F.col(c), F.lit(0)) if skip_nulls else F.col(c) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def row_max(cols: list[str]) -> Column:
    """Largest value across columns, null when any is null."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*[F.col(c) for c in cols]))


def indicator(predicate: Column) -> Column:
    """1 when the predicate holds, 0 when it fails, null when it is unknown."""
    return F.when(predicate, F.lit(1)).when(~predicate, F.lit(0))


def cut(col: Column, breaks: list[float], labels: list[str] | None = None, right: bool = True) -> Column:
    """Label of the bin holding the value: (a, b] when ``right`` else [a, b); outside is null."""
    labels = labels or [
        (f"({a:g},{b:g}]" if right else f"[{a:g},{b:g})") for a, b in zip(breaks, breaks[1:])
    ]
    expr = F.lit(None).cast("string")
    for (a, b), lab in reversed(list(zip(zip(breaks, breaks[1:]), labels))):
        inside = (col > a) & (col <= b) if right else (col >= a) & (col < b)
        expr = F.when(inside, F.lit(lab)).otherwise(expr)
    return expr


def levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-null levels per column with their alphabetical position (1 is the baseline)."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])).alias("_l")).select("_l.*")
    d = long.filter(F.col("level").isNotNull()).distinct()
    return d.withColumn("position", F.row_number().over(Window.partitionBy("column_name").orderBy("level")).cast("int"))


def interactions(df: DataFrame, products: list[tuple[str, ...]] = (), powers: dict[str, int] | None = None) -> DataFrame:
    """Add product terms named 'a:b' and power terms named 'a^k'."""
    cols = []
    for combo in products:
        e = F.col(combo[0]).cast("double")
        for c in combo[1:]:
            e = e * F.col(c).cast("double")
        cols.append(e.alias(":".join(combo)))
    for c, k in (powers or {}).items():
        cols.append(F.pow(F.col(c).cast("double"), k).alias(f"{c}^{k}"))
    return df.select("*", *cols)


def log_shift(col: Column) -> Column:
    """ln(x + 1)."""
    return F.log1p(col)


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls of numeric columns with the column mean (one aggregate, broadcast back)."""
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols])
    out = df.join(F.broadcast(means), how="cross")
    return out.select(*[F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / sample sd per column; null when the sd is 0 or undefined."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    out = df.join(F.broadcast(stats), how="cross")
    return out.select(*[
        F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def split(df: DataFrame, key: list[str], fraction: float, seed: int = 42, exact: bool = False) -> DataFrame:
    """Add split = 'train' / 'test' from a seeded hash of the key columns.

    With ``exact`` exactly ceil(fraction n) rows are training rows (a global
    rank on the hash, range-partitioned); otherwise each row is training with
    probability ``fraction``.
    """
    u = seeded_unit(seed, *[F.col(c) for c in key])
    tagged = df.withColumn("_u", u)
    if not exact:
        return tagged.withColumn("split", F.when(F.col("_u") < fraction, "train").otherwise("test")).drop("_u")
    n = df.count()
    ranked = global_rank(tagged, [F.col("_u").asc()] + [F.col(c).asc_nulls_first() for c in key], "_r")
    return ranked.withColumn("split", F.when(F.col("_r") <= math.ceil(fraction * n), "train").otherwise("test")).drop("_u", "_r")


def sample_n(df: DataFrame, n: int, key: list[str], by: list[str] | None = None, seed: int = 42) -> DataFrame:
    """Exactly min(n, m) rows per group without replacement, repeatable for the seed."""
    order = [seeded_unit(seed, *[F.col(c) for c in key]).asc()] + [F.col(c).asc_nulls_first() for c in key]
    if not by:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")
