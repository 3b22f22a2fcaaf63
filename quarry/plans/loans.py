"""Loan applications workload: ingest, defaulter profiles, distributions, the
annuity-on-income model with intervals and diagnostics, and a default-risk
classifier."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from quarry.functions.distributions import chi2_sf, t_ppf
from quarry.operators import stattests
from quarry.operators.density import kde_on_grid
from quarry.operators.evaluation import regression_metrics
from quarry.operators.linear import ols
from quarry.operators.ordering import global_rank
from quarry.operators.profile import by_dimensions, missing_report, shape, value_profile
from quarry.operators.ranks import auc_from_scores
from quarry.session import job_folder
from quarry.sources import ingest
from quarry.sources.common import sub, write_table
from quarry.sources.readers import read_table
from quarry.sources.schemas import SCHEMAS

AMOUNTS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]
NUMERIC = [f.name for f in SCHEMAS["loan_applications"].fields if isinstance(f.dataType, NumericType) and f.name != "SK_ID_CURR"]


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def loan_applications_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the export once, blanks to null, quarantine bad keys or labels, write the table."""
    report = ingest.run_loans_job(spark, data_dir, output_dir)
    return spark.read.parquet(sub(report["folder"], "applications"))


LOAN_APPLICATIONS_INGEST_SQL = "SELECT " + ", ".join(
    f"NULLIF(trim({f.name}), '') AS {f.name}" if isinstance(f.dataType, StringType)
    else (f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}" if f.dataType.simpleString() == "double" else f.name)
    for f in SCHEMAS["loan_applications"].fields
) + """ FROM loan_applications
WHERE SK_ID_CURR IS NOT NULL AND TARGET IN (0, 1)
  AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM loan_applications GROUP BY 1 HAVING count(*) = 1)"""


def loan_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column and the ids of applications missing annuity or goods price."""
    a = applications(spark, data_dir)
    cols = missing_report(a, "loan_applications").select(
        F.lit("column").alias("kind"), "column_name", F.lit(None).cast("bigint").alias("sk_id_curr"), "n_rows", "n_null", "null_share"
    )
    first = F.when(F.col("AMT_ANNUITY").isNull(), F.lit("AMT_ANNUITY")).when(F.col("AMT_GOODS_PRICE").isNull(), F.lit("AMT_GOODS_PRICE"))
    rows = a.filter(first.isNotNull()).select(
        F.lit("incomplete").alias("kind"), first.alias("column_name"), F.col("SK_ID_CURR").alias("sk_id_curr"),
        F.lit(None).cast("bigint").alias("n_rows"), F.lit(None).cast("bigint").alias("n_null"), F.lit(None).cast("double").alias("null_share"),
    )
    return cols.unionByName(rows)


LOAN_MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT 'column' AS kind, '{c}' AS column_name, CAST(NULL AS BIGINT) AS sk_id_curr, count(*) AS n_rows,"
    f" count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM loan_applications"
    for c in [f.name for f in SCHEMAS["loan_applications"].fields]
) + """
UNION ALL
SELECT 'incomplete', CASE WHEN AMT_ANNUITY IS NULL THEN 'AMT_ANNUITY' ELSE 'AMT_GOODS_PRICE' END, SK_ID_CURR, NULL, NULL, NULL
FROM loan_applications WHERE AMT_ANNUITY IS NULL OR AMT_GOODS_PRICE IS NULL"""


def loan_defaulter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulters against repayers: counts, means and totals of the four amounts in a fixed order."""
    a = applications(spark, data_dir).filter(F.col("TARGET").isin(0, 1))
    cohort = F.when(F.col("TARGET") == 1, F.lit("defaulter")).otherwise(F.lit("repayer"))
    long = a.select(cohort.alias("cohort"), F.posexplode(F.array(*[F.col(c) for c in AMOUNTS])).alias("_pos", "x"))
    g = long.groupBy("cohort", "_pos").agg(
        F.count(F.lit(1)).alias("n_applications"), F.count("x").alias("n"), F.avg("x").alias("mean"), F.sum("x").alias("total")
    )
    names = F.element_at(F.array(*[F.lit(c) for c in AMOUNTS]), (F.col("_pos") + 1).cast("int"))
    return g.select(
        "cohort", (F.col("_pos") + 1).cast("int").alias("position"), names.alias("measure"), "n_applications", "n", "mean",
        F.bround("mean", 0).alias("mean_rounded"), "total",
    )


LOAN_DEFAULTER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CASE WHEN TARGET = 1 THEN 'defaulter' ELSE 'repayer' END AS cohort, {i + 1} AS position, '{c}' AS measure,"
    f" count(*) AS n_applications, count({c}) AS n, avg({c}) AS mean, round_even(avg({c}), 0) AS mean_rounded, sum({c}) AS total"
    f" FROM loan_applications WHERE TARGET IN (0, 1) GROUP BY 1"
    for i, c in enumerate(AMOUNTS)
)

SUM_DIMENSIONS = ["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_HOUSING_TYPE",
                  "ORGANIZATION_TYPE", "NAME_FAMILY_STATUS", "FLAG_OWN_CAR"]
COUNT_DIMENSIONS = ["REGION_RATING_CLIENT", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT_W_CITY"]


def defaulter_credit_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulters' credit by eleven dimensions in one scan: eight sums and three counts."""
    d = applications(spark, data_dir).filter(F.col("TARGET") == 1).withColumn(
        "CNT_FAM_MEMBERS", F.col("CNT_FAM_MEMBERS").cast("bigint")
    )
    g = by_dimensions(d, SUM_DIMENSIONS + COUNT_DIMENSIONS, [F.sum("AMT_CREDIT").alias("_sum"), F.count("AMT_CREDIT").alias("_count")])
    is_sum = F.col("dimension").isin(*SUM_DIMENSIONS)
    g = g.filter(F.col("level").isNotNull()).select(
        "dimension", "level", F.when(is_sum, F.lit("sum")).otherwise(F.lit("count")).alias("measure"),
        F.when(is_sum, F.col("_sum")).otherwise(F.col("_count").cast("double")).alias("value"),
    )
    return g.withColumn("share", F.try_divide(F.col("value"), F.sum("value").over(Window.partitionBy("dimension"))))


DEFAULTER_CREDIT_BREAKDOWNS_SQL = "WITH d AS (SELECT * FROM loan_applications WHERE TARGET = 1), g AS (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS dimension, CAST({c} AS VARCHAR) AS level, 'sum' AS measure, sum(AMT_CREDIT) AS value FROM d WHERE {c} IS NOT NULL GROUP BY 2" for c in SUM_DIMENSIONS]
    + [f"SELECT '{c}', CAST(CAST({c} AS BIGINT) AS VARCHAR), 'count', CAST(count(AMT_CREDIT) AS DOUBLE) FROM d WHERE {c} IS NOT NULL GROUP BY 2" for c in COUNT_DIMENSIONS]
) + ")\nSELECT *, value / sum(value) OVER (PARTITION BY dimension) AS share FROM g"


def loan_shape_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and excess kurtosis of income, credit, annuity and goods price."""
    return shape(applications(spark, data_dir), AMOUNTS)


LOAN_SHAPE_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n,
  CASE WHEN count({c}) >= 4 AND var_pop({c}) > 0 THEN
    (avg(power({c} - m, 3)) / power(avg(power({c} - m, 2)), 1.5)) * sqrt(count({c}) * (count({c}) - 1.0)) / (count({c}) - 2) END AS skew,
  CASE WHEN count({c}) >= 4 AND var_pop({c}) > 0 THEN
    ((count({c}) + 1.0) * (avg(power({c} - m, 4)) / power(avg(power({c} - m, 2)), 2) - 3) + 6) * (count({c}) - 1.0)
    / ((count({c}) - 2.0) * (count({c}) - 3.0)) END AS kurtosis
FROM loan_applications, (SELECT avg({c}) AS m FROM loan_applications)"""
    for c in AMOUNTS
)


def loan_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value profile of every numeric application column except the id."""
    return value_profile(applications(spark, data_dir), NUMERIC)


def loan_density_by_target(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of credit for defaulters and repayers on one shared grid (Scott's bandwidth)."""
    a = applications(spark, data_dir).filter(F.col("AMT_CREDIT").isNotNull() & F.col("TARGET").isin(0, 1)).select(
        F.col("TARGET").alias("target"), "AMT_CREDIT"
    )
    stats = a.groupBy("target").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("AMT_CREDIT").alias("s"))
    rng = a.agg(F.min("AMT_CREDIT").alias("lo"), F.max("AMT_CREDIT").alias("hi"))
    h = F.when(F.coalesce(F.col("s"), F.lit(0.0)) > 0, F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).otherwise(F.lit(1.0))
    params = stats.crossJoin(F.broadcast(rng)).select("target", "n", h.alias("h"), "lo", "hi")
    d = kde_on_grid(a, "AMT_CREDIT", ["target"], params, points)
    return d.select(F.col("target").cast("int"), "point", "x", "bandwidth", "density")


def loan_pair_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """2-D bin counts of each pair of amounts per repayment status on shared equal-width bins."""
    a = applications(spark, data_dir)
    pairs = [(AMOUNTS[i], AMOUNTS[j]) for i in range(len(AMOUNTS)) for j in range(i + 1, len(AMOUNTS))]
    long = a.select("TARGET", F.explode(F.array(*[
        F.struct(F.lit(x).alias("x_col"), F.lit(y).alias("y_col"), F.col(x).alias("x"), F.col(y).alias("y")) for x, y in pairs
    ])).alias("_p")).select(F.col("TARGET").alias("target"), "_p.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    edges = long.groupBy("x_col", "y_col").agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))

    def cut(v, lo, hi):
        raw = F.floor((v - lo) / (hi - lo) * bins).cast("int")
        return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))

    j = long.join(F.broadcast(edges), ["x_col", "y_col"])
    return j.groupBy("x_col", "y_col", F.col("target").cast("int").alias("target"),
                     cut(F.col("x"), F.col("x0"), F.col("x1")).alias("bin_x"), cut(F.col("y"), F.col("y0"), F.col("y1")).alias("bin_y")).agg(
        F.count(F.lit(1)).alias("n"))


LOAN_PAIR_GRID_SQL = "WITH l AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x_col, '{y}' AS y_col, TARGET AS target, {x} AS x, {y} AS y FROM loan_applications WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
    for i, x in enumerate(AMOUNTS) for y in AMOUNTS[i + 1:]
) + """),
e AS (SELECT x_col, y_col, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM l GROUP BY 1, 2)
SELECT l.x_col, l.y_col, CAST(target AS INTEGER) AS target,
  CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor((x - x0) / (x1 - x0) * 20), 19) END AS INTEGER) AS bin_x,
  CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor((y - y0) / (y1 - y0) * 20), 19) END AS INTEGER) AS bin_y,
  count(*) AS n
FROM l JOIN e ON l.x_col = e.x_col AND l.y_col = e.y_col GROUP BY ALL"""


def loan_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the numeric columns for defaulters, pairwise deletion of nulls."""
    cols = [c for c in NUMERIC if c != "TARGET"]
    return stattests.correlation_matrix(applications(spark, data_dir).filter(F.col("TARGET") == 1), cols, min_n=2)


def organization_term_frequencies(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Word weights of defaulters' organisation types, scaled to the most frequent word."""
    a = applications(spark, data_dir).filter((F.col("TARGET") == 1) & F.col("ORGANIZATION_TYPE").isNotNull())
    words = a.select(F.explode(F.split(F.lower("ORGANIZATION_TYPE"), r"[^\p{L}\p{N}]+")).alias("word")).filter(
        (F.char_length("word") > 1) & (F.col("word") != "unstated")
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct word: ranking the vocabulary is a small window.
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return ranked.select("word", "n", (F.col("n") / F.max("n").over(Window.partitionBy(F.lit(0)))).alias("weight"))


ORGANIZATION_TERM_FREQUENCIES_SQL = """
WITH w AS (
  SELECT unnest(regexp_split_to_array(lower(ORGANIZATION_TYPE), '[^\\pL\\pN]+')) AS word
  FROM loan_applications WHERE TARGET = 1 AND ORGANIZATION_TYPE IS NOT NULL
),
c AS (SELECT word, count(*) AS n FROM w WHERE length(word) > 1 AND word <> 'unstated' GROUP BY word),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rk FROM c)
SELECT word, n, n / max(n) OVER () AS weight FROM r WHERE rk <= 50
"""

# ---------------------------------------------------------------- annuity model


def _defaulters_with_annuity(spark, data_dir) -> DataFrame:
    return applications(spark, data_dir).filter((F.col("TARGET") == 1) & F.col("AMT_ANNUITY").isNotNull() & F.col("AMT_INCOME_TOTAL").isNotNull())


def _split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", F.when(F.pmod(F.col("SK_ID_CURR"), F.lit(5)) == 0, F.lit("test")).otherwise(F.lit("train")))


def annuity_ols_prediction_intervals(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Annuity on income fitted on training defaulters; fitted value with confidence and
    prediction intervals for each held-out application."""
    d = _split(_defaulters_with_annuity(spark, data_dir))
    fit = ols(d.filter(F.col("split") == "train"), "AMT_ANNUITY", ["AMT_INCOME_TOTAL"])
    b0, b1 = (float(v) for v in fit.beta)
    n = fit.n
    mx = fit.means["AMT_INCOME_TOTAL"]
    sxx = 1.0 / fit.xtx_inv[1, 1]
    s = math.sqrt(fit.sigma2)
    q = t_ppf(1 - (1 - level) / 2, n - 2)
    x = F.col("AMT_INCOME_TOTAL")
    fitted = F.lit(b0) + F.lit(b1) * x
    h = F.lit(1.0 / n) + (x - F.lit(mx)) * (x - F.lit(mx)) / F.lit(sxx)
    test = d.filter(F.col("split") == "test")
    return test.select(
        F.col("SK_ID_CURR").alias("sk_id_curr"), F.col("AMT_ANNUITY").alias("actual"), fitted.alias("fitted"),
        (fitted - F.lit(q * s) * F.sqrt(h)).alias("ci_low"), (fitted + F.lit(q * s) * F.sqrt(h)).alias("ci_high"),
        (fitted - F.lit(q * s) * F.sqrt(1 + h)).alias("pi_low"), (fitted + F.lit(q * s) * F.sqrt(1 + h)).alias("pi_high"),
    )


def annuity_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and signed R2 of the annuity model on its training and test rows."""
    d = _split(_defaulters_with_annuity(spark, data_dir))
    fit = ols(d.filter(F.col("split") == "train"), "AMT_ANNUITY", ["AMT_INCOME_TOTAL"])
    scored = d.withColumn("_pred", fit.prediction())
    return regression_metrics(scored, "AMT_ANNUITY", "_pred", ["split"])


ANNUITY_REGRESSION_METRICS_SQL = """
WITH d AS (
  SELECT SK_ID_CURR, AMT_ANNUITY AS y, AMT_INCOME_TOTAL AS x, CASE WHEN SK_ID_CURR % 5 = 0 THEN 'test' ELSE 'train' END AS split
  FROM loan_applications WHERE TARGET = 1 AND AMT_ANNUITY IS NOT NULL AND AMT_INCOME_TOTAL IS NOT NULL
),
f AS (SELECT regr_intercept(y, x) AS b0, regr_slope(y, x) AS b1 FROM d WHERE split = 'train'),
s AS (SELECT split, y, y - (b0 + b1 * x) AS e FROM d, f)
SELECT split, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg(e * e) / var_pop(y) END AS r2
FROM s GROUP BY split
"""


def annuity_standardized_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, fitted, residual and standardised residual for every defaulter."""
    d = _defaulters_with_annuity(spark, data_dir)
    fit = ols(d, "AMT_ANNUITY", ["AMT_INCOME_TOTAL"])
    r = d.select(F.col("SK_ID_CURR").alias("sk_id_curr"), F.col("AMT_ANNUITY").alias("actual"), fit.prediction().alias("fitted")).withColumn(
        "residual", F.col("actual") - F.col("fitted"))
    stats = r.agg(F.avg("residual").alias("_m"), F.stddev_samp("residual").alias("_s"))
    return r.crossJoin(F.broadcast(stats)).select(
        "sk_id_curr", "actual", "fitted", "residual",
        F.when(F.col("_s") > 0, (F.col("residual") - F.col("_m")) / F.col("_s")).alias("standardized"),
    )


ANNUITY_STANDARDIZED_RESIDUALS_SQL = """
WITH d AS (SELECT SK_ID_CURR, AMT_ANNUITY AS y, AMT_INCOME_TOTAL AS x FROM loan_applications
           WHERE TARGET = 1 AND AMT_ANNUITY IS NOT NULL AND AMT_INCOME_TOTAL IS NOT NULL),
f AS (SELECT regr_intercept(y, x) AS b0, regr_slope(y, x) AS b1 FROM d),
r AS (SELECT SK_ID_CURR AS sk_id_curr, y AS actual, b0 + b1 * x AS fitted, y - (b0 + b1 * x) AS residual FROM d, f)
SELECT *, CASE WHEN stddev_samp(residual) OVER () > 0 THEN (residual - avg(residual) OVER ()) / stddev_samp(residual) OVER () END AS standardized FROM r
"""


def annuity_influential_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each defaulter's application sways the annuity model: leverage, residual without it, Cook's distance.

    All come from the fit to all rows, without a refit. Where the other rows
    share one income, a fit without the row does not exist and both of its
    figures are null, as is Cook's distance when the model fits every row
    exactly. There are no rows with fewer than three applications or with one
    income only.
    """
    d = _defaulters_with_annuity(spark, data_dir).select(F.col("SK_ID_CURR").alias("sk_id_curr"), F.col("AMT_INCOME_TOTAL").alias("x"), F.col("AMT_ANNUITY").alias("y"))
    fit = ols(d, "y", ["x"])
    known = fit is not None and fit.n >= 3 and fit.p == 2
    n, slope, spread, s2 = (fit.n, float(fit.beta[1]), float(1 / fit.xtx_inv[1, 1]), fit.sigma2 if fit.sse > 1e-20 * fit.sst else None) if known else (1, 0.0, 1.0, None)
    low, high = d.agg(F.min("x"), F.max("x")).first()
    at_low, at_high = d.agg(F.count_if(F.col("x") == low), F.count_if(F.col("x") == high)).first() if known else (0, 0)
    alone = F.lit(False)
    for end, others in ((low, at_high), (high, at_low)):
        alone = alone | (F.lit(others == n - 1) & (F.col("x") == end))
    away = F.col("x") - (fit.means["x"] if known else 0.0)
    h = F.lit(1.0 / n) + away * away / spread
    found = d.where(F.lit(known)).select("sk_id_curr", h.alias("leverage"), (F.col("y") - (fit.means["y"] if known else 0.0) - slope * away).alias("e"), alone.alias("alone"))
    deleted = F.when(~F.col("alone"), F.col("e") / (1 - F.col("leverage")))
    cook = deleted * deleted * F.col("leverage") / F.lit(2 * s2 if s2 else None).cast("double")
    return found.select("sk_id_curr", "leverage", deleted.alias("deleted_residual"), cook.alias("cooks_distance"))


ANNUITY_INFLUENTIAL_APPLICATIONS_SQL = """
WITH d AS (SELECT SK_ID_CURR AS id, AMT_ANNUITY AS y, AMT_INCOME_TOTAL AS x FROM loan_applications
           WHERE TARGET = 1 AND AMT_ANNUITY IS NOT NULL AND AMT_INCOME_TOTAL IS NOT NULL),
f AS (SELECT count(*) AS n, avg(x) AS mx, regr_sxx(y, x) AS sxx, regr_slope(y, x) AS b1, regr_intercept(y, x) AS b0 FROM d),
r AS (SELECT id, n, 1.0 / n + (x - mx) * (x - mx) / sxx AS h, y - b0 - b1 * x AS e FROM d, f),
s AS (SELECT *, sum(e * e) OVER () / (n - 2) AS s2 FROM r)
SELECT id AS sk_id_curr, h AS leverage, e / (1 - h) AS deleted_residual, e * e * h / ((1 - h) * (1 - h) * 2 * s2) AS cooks_distance FROM s
"""


def _omnibus(n: int, skew: float, kurt: float) -> tuple[float, float]:
    """D'Agostino-Pearson K^2 from sample skewness and (non-excess) kurtosis."""
    if n < 8:
        return float("nan"), float("nan")
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    yy = y / alpha
    z_s = delta * math.log(yy + math.sqrt(yy * yy + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1.0) ** 2 * (n + 3) * (n + 5))
    x = (kurt - e) / math.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7.0) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2.0) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / (sb1 * sb1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * math.sqrt(2 / (a - 4.0))
    term2 = math.copysign(((1 - 2.0 / a) / abs(denom)) ** (1 / 3.0), denom) if denom != 0 else float("nan")
    z_k = (term1 - term2) / math.sqrt(2 / (9.0 * a))
    k2 = z_s * z_s + z_k * z_k
    return k2, chi2_sf(k2, 2)


def annuity_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footer diagnostics of the annuity model fitted on all defaulters: Durbin-Watson
    (rows in id order), Jarque-Bera, omnibus normality test and condition number."""
    d = _defaulters_with_annuity(spark, data_dir)
    fit = ols(d, "AMT_ANNUITY", ["AMT_INCOME_TOTAL"])
    r = d.select("SK_ID_CURR", (F.col("AMT_ANNUITY") - fit.prediction()).alias("e"))
    ranked = global_rank(r, [F.col("SK_ID_CURR").asc()], "_t")
    nxt = ranked.select((F.col("_t") - 1).alias("_t"), F.col("e").alias("e_next"))
    dw_num = ranked.join(nxt, "_t").agg(F.sum(F.pow(F.col("e_next") - F.col("e"), 2))).collect()[0][0] or 0.0
    m = r.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("e") * F.col("e")).alias("sse"), F.skewness("e").alias("g1"), F.kurtosis("e").alias("g2")).collect()[0]
    n, sse, g1, g2 = int(m["n"]), float(m["sse"]), float(m["g1"]), float(m["g2"])
    jb = n / 6.0 * (g1 * g1 + g2 * g2 / 4.0)
    k2, k2p = _omnibus(n, g1, g2 + 3.0)
    xtx = np.linalg.inv(fit.xtx_inv)
    eig = np.linalg.eigvalsh(xtx)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else float("inf")
    row = (n, dw_num / sse if sse > 0 else None, jb, chi2_sf(jb, 2), k2, k2p, g1, g2 + 3.0, cond)
    return spark.createDataFrame([row], "n bigint, durbin_watson double, jarque_bera double, jb_p_value double, omnibus double,"
                                       " omnibus_p_value double, skew double, kurtosis double, condition_number double")


# ---------------------------------------------------------------- classifier


def default_risk_classifier(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Probability of payment difficulties for every application.

    Text columns are indexed (unseen and null values get their own level) and
    one-hot encoded; numeric columns are mean-imputed with a missing flag; a
    logistic regression is trained on applications whose id is not a multiple
    of 5. The fitted pipeline and the held-out AUC are saved with the job.
    """
    a = applications(spark, data_dir).filter(F.col("TARGET").isin(0, 1))
    text = [f.name for f in a.schema.fields if isinstance(f.dataType, StringType)]
    nums = [c for c in NUMERIC if c != "TARGET"]
    prepared = a.select(
        "SK_ID_CURR", F.col("TARGET").cast("double").alias("label"), *text,
        *[F.col(c).cast("double").alias(c) for c in nums],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in nums],
    )
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc") for c in text]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in text], outputCols=[f"{c}_vec" for c in text], handleInvalid="keep")
    imp = Imputer(inputCols=nums, outputCols=[f"{c}_imp" for c in nums], strategy="mean")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in text] + [f"{c}_imp" for c in nums] + [f"{c}_missing" for c in nums], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, elasticNetParam=0.0, maxIter=200, standardization=True)
    pipeline = Pipeline(stages=idx + [ohe, imp, vec, lr])
    is_train = F.pmod(F.col("SK_ID_CURR"), F.lit(5)) != 0
    model = pipeline.fit(prepared.filter(is_train))
    folder = job_folder(spark, "default_risk_classifier", output_dir)
    model.write().overwrite().save(sub(folder, "model"))
    scored = model.transform(prepared).select(
        F.col("SK_ID_CURR").alias("sk_id_curr"), F.col("label"), vector_to_array("probability")[1].alias("probability"), is_train.alias("_train")
    )
    write_table(scored, sub(folder, "scores"))
    scored = spark.read.parquet(sub(folder, "scores"))
    held = auc_from_scores(scored.filter(~F.col("_train")), "label", "probability").select(F.lit("heldout_auc").alias("metric"), F.col("auc").alias("value"))
    write_table(held, sub(folder, "report"))
    return scored.select("sk_id_curr", "probability")


STUDY_PARTS = {
    "loan_missing_report": loan_missing_report,
    "loan_defaulter_profile": loan_defaulter_profile,
    "defaulter_credit_breakdowns": defaulter_credit_breakdowns,
    "loan_shape_statistics": loan_shape_statistics,
    "loan_value_profile": loan_value_profile,
    "loan_density_by_target": loan_density_by_target,
    "loan_pair_grid": loan_pair_grid,
    "loan_correlation_matrix": loan_correlation_matrix,
    "organization_term_frequencies": organization_term_frequencies,
    "annuity_ols_prediction_intervals": annuity_ols_prediction_intervals,
    "annuity_regression_metrics": annuity_regression_metrics,
    "annuity_standardized_residuals": annuity_standardized_residuals,
    "annuity_residual_diagnostics": annuity_residual_diagnostics,
    "annuity_influential_applications": annuity_influential_applications,
}


def loan_default_study(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole loan study: ingest, defaulter profiles, credit breakdowns, the annuity
    model with intervals and metrics; every result table is written under one folder."""
    folder = job_folder(spark, "loan_default_study", output_dir)
    report = ingest.run_loans_job(spark, data_dir, sub(folder, "ingest"))
    rows = [("applications", report["rows_written"])]
    for name, fn in STUDY_PARTS.items():
        write_table(fn(spark, data_dir), sub(folder, name))
        rows.append((name, spark.read.parquet(sub(folder, name)).count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def _loan_corr_sql() -> str:
    from quarry.plans.flights import _corr_sql

    return _corr_sql("WITH d AS (SELECT * FROM loan_applications WHERE TARGET = 1)\n", "d", [c for c in NUMERIC if c != "TARGET"])


LOAN_CORRELATION_MATRIX_SQL = _loan_corr_sql()


def default_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate, weight of evidence and information value of every text attribute's levels.

    The applications are counted once per attribute and level; all shares come from those counts.
    """
    applications = read_table(spark, data_dir, "loan_applications").where(F.col("TARGET").isin(0, 1))
    attributes = [f.name for f in applications.schema if isinstance(f.dataType, StringType)]
    counts = applications.unpivot("TARGET", attributes, "attribute", "level").groupBy("attribute", "level").agg(
        F.count("*").alias("n_applications"), F.sum("TARGET").alias("n_defaulters"))
    whole = Window.partitionBy("attribute")
    repayers = F.col("n_applications") - F.col("n_defaulters")
    shares = counts.withColumn("d", F.try_divide("n_defaulters", F.sum("n_defaulters").over(whole))).withColumn("r", F.try_divide(repayers, F.sum(repayers).over(whole)))
    evidence = shares.withColumn("woe", F.when((F.col("d") > 0) & (F.col("r") > 0), F.ln(F.col("r") / F.col("d"))))
    value = F.sum((F.col("r") - F.col("d")) * F.col("woe")).over(whole)
    return evidence.select("attribute", "level", "n_applications", "n_defaulters", (F.col("n_defaulters") / F.col("n_applications")).alias("default_rate"), "woe", value.alias("iv"))


DEFAULT_INFORMATION_VALUE_SQL = f"""
WITH levels AS ({" UNION ALL ".join(
    f"SELECT '{f.name}' AS attribute, {f.name} AS level, TARGET FROM loan_applications WHERE TARGET IN (0, 1)"
    for f in SCHEMAS["loan_applications"] if isinstance(f.dataType, StringType))}),
counts AS (SELECT attribute, level, count(*) AS n, CAST(sum(TARGET) AS BIGINT) AS bad FROM levels GROUP BY ALL),
shares AS (SELECT *, bad / sum(bad) OVER a AS d, (n - bad) / sum(n - bad) OVER a AS r FROM counts WINDOW a AS (PARTITION BY attribute)),
evidence AS (SELECT *, CASE WHEN d > 0 AND r > 0 THEN ln(r / d) END AS woe FROM shares)
SELECT attribute, level, n AS n_applications, bad AS n_defaulters, bad / n AS default_rate, woe, sum((r - d) * woe) OVER (PARTITION BY attribute) AS iv
FROM evidence
"""
