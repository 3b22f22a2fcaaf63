"""Marketing campaign workload: prepared customer features, cohort tests, linear,
panel, interaction and binary-choice models with robust inference."""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_sf, t_two_sided, vec
from quarry.operators import stattests
from quarry.operators.evaluation import confusion_metrics
from quarry.operators.glm import GlmFit, binary_density, binary_mean, fit_glm
from quarry.operators.gram import batch_sums, shifted_moments
from quarry.operators.grouped import ols_by
from quarry.operators.linear import INTERCEPT, cluster_covariance, hc_covariance, ols, ols_many, residual_sums, solve_from_moments, wald_f
from quarry.operators.ordering import global_rank, with_earlier
from quarry.operators.profile import describe, measures_long
from quarry.operators.smoothing import lowess
from quarry.session import job_folder
from quarry.sources.common import persisted, sub, write_table
from quarry.sources.readers import read_table
from quarry.sources.schemas import SCHEMAS

MNT = ["MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts", "MntSweetProducts", "MntGoldProds"]
PURCHASES = ["NumDealsPurchases", "NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases"]
CAMPAIGNS = ["AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5"]


def prepare(shoppers: DataFrame) -> DataFrame:
    """One row per customer with the derived campaign features; inputs unchanged.

    Column names are case-insensitive in Spark, so the reported income is kept
    as ``Income_original`` next to the imputed ``income``.
    """
    distinct = shoppers.dropDuplicates(["ID"])
    mean_income = distinct.agg(F.avg("Income").alias("_mean_income"))
    spend = sum((F.col(c) for c in MNT[1:]), F.col(MNT[0]))
    purchases = sum((F.coalesce(F.col(c), F.lit(0)) for c in PURCHASES[1:]), F.coalesce(F.col(PURCHASES[0]), F.lit(0)))
    any_null = F.lit(False)
    for c in CAMPAIGNS:
        any_null = any_null | F.col(c).isNull()
    decade = F.floor(F.col("Year_Birth") / 10) * 10
    yob = F.when(F.col("Year_Birth").between(1960, 2009), F.format_string("[%d,%d)", decade.cast("int"), (decade + 10).cast("int")))
    kept = [F.col(c).alias("Income_original" if c == "Income" else c) for c in distinct.columns]
    return distinct.crossJoin(F.broadcast(mean_income)).select(
        *kept,
        F.coalesce(F.col("Income"), F.col("_mean_income")).alias("income"),
        spend.cast("int").alias("expenditure"),
        purchases.cast("int").alias("total_purchases"),
        (purchases * purchases).cast("int").alias("purchasesq"),
        F.when(any_null, F.lit(None)).otherwise(F.greatest(*[F.col(c) for c in CAMPAIGNS])).cast("int").alias("accepted_any"),
        F.when(F.col("Recency") <= 30, 1).otherwise(0).alias("last30"),
        F.when(F.col("Year_Birth") >= 2000, F.lit("genz")).otherwise(F.lit("millennial")).alias("cohort"),
        yob.alias("yob_level"),
        F.year("Dt_Customer").alias("yr_customer"),
        F.log1p(F.coalesce(F.col("Income"), F.col("_mean_income"))).alias("ln_income"),
        F.log1p(spend).alias("ln_expenditure"),
        F.when(F.col("Education") == "PhD", 1).otherwise(0).alias("phd"),
    ).drop("_mean_income")


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(read_table(spark, data_dir, "shoppers"))


def shopper_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare, report nulls before and after imputation, write the prepared table."""
    folder = job_folder(spark, "shopper_features", output_dir)
    raw = read_table(spark, data_dir, "shoppers")
    prep = prepare(raw)
    write_table(prep, sub(folder, "shoppers_prepared"))
    written = spark.read.parquet(sub(folder, "shoppers_prepared"))
    nulls = written.agg(F.count_if(F.col("Income_original").isNull()).alias("income_null_before"), F.count_if(F.col("income").isNull()).alias("income_null_after"))
    write_table(nulls, sub(folder, "null_report"))
    return written


SHOPPER_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT ON (ID) * FROM shoppers),
m AS (SELECT avg(Income) AS mi FROM d)
SELECT """ + ", ".join("Income AS Income_original" if f.name == "Income" else f.name for f in SCHEMAS["shoppers"].fields) + """,
  coalesce(d.Income, mi) AS income,
  CAST(MntWines + MntFruits + MntMeatProducts + MntFishProducts + MntSweetProducts + MntGoldProds AS INTEGER) AS expenditure,
  CAST(coalesce(NumDealsPurchases, 0) + coalesce(NumWebPurchases, 0) + coalesce(NumCatalogPurchases, 0) + coalesce(NumStorePurchases, 0) AS INTEGER) AS total_purchases,
  CAST(power(coalesce(NumDealsPurchases, 0) + coalesce(NumWebPurchases, 0) + coalesce(NumCatalogPurchases, 0) + coalesce(NumStorePurchases, 0), 2) AS INTEGER) AS purchasesq,
  CAST(greatest(AcceptedCmp1, AcceptedCmp2, AcceptedCmp3, AcceptedCmp4, AcceptedCmp5) AS INTEGER) AS accepted_any,
  CASE WHEN Recency <= 30 THEN 1 ELSE 0 END AS last30,
  CASE WHEN Year_Birth >= 2000 THEN 'genz' ELSE 'millennial' END AS cohort,
  CASE WHEN Year_Birth BETWEEN 1960 AND 2009 THEN '[' || CAST(Year_Birth // 10 * 10 AS VARCHAR) || ',' || CAST(Year_Birth // 10 * 10 + 10 AS VARCHAR) || ')' END AS yob_level,
  CAST(year(Dt_Customer) AS INTEGER) AS yr_customer,
  ln(coalesce(d.Income, mi) + 1) AS ln_income,
  ln(MntWines + MntFruits + MntMeatProducts + MntFishProducts + MntSweetProducts + MntGoldProds + 1) AS ln_expenditure,
  CASE WHEN Education = 'PhD' THEN 1 ELSE 0 END AS phd
FROM d, m
"""

# ---------------------------------------------------------------- descriptive and tests


def shopper_describe_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of spend, income, purchases and recency by response to the last offer."""
    p = prepared(spark, data_dir).filter(F.col("Response").isin(0, 1)).withColumn(
        "response_group", F.when(F.col("Response") == 1, F.lit("Accepted")).otherwise(F.lit("Rejected")))
    d = describe(p, ["income", "expenditure", "total_purchases", "Recency", "NumWebVisitsMonth"], ["response_group"])
    return d.select("response_group", "measure", "n", "mean", "sd", "median", "trimmed", "mad", "min", "max", "range", "se")


WELCH_MEASURES = MNT + PURCHASES + ["NumWebVisitsMonth", "expenditure", "income"]


def cohort_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Welch tests of genz against millennial customers for each measure."""
    p = prepared(spark, data_dir)
    a, b = F.col("cohort") == "genz", F.col("cohort") == "millennial"
    names = ["n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b"]
    moments = measures_long(p, WELCH_MEASURES, lambda x: list(zip(names, stattests.welch_moments(x, a, b))))
    return moments.select("measure", "n_a", "n_b", "mean_a", "mean_b", *stattests.welch_columns("two-sided"))


CHANNELS = {"Deals": "NumDealsPurchases", "Web": "NumWebPurchases", "Catalog": "NumCatalogPurchases", "Store": "NumStorePurchases"}


def channel_purchase_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases by channel in long form; mean per channel for each segment."""
    p = prepared(spark, data_dir)
    seg = F.array(
        F.lit("all"), F.when(F.col("cohort") == "genz", F.lit("genz")), F.when(F.col("cohort") == "millennial", F.lit("millennial")),
        F.when(F.col("accepted_any") == 1, F.lit("accepted_any")),
    )
    long = p.select(F.explode(F.filter(seg, lambda s: s.isNotNull())).alias("segment"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("channel"), F.col(v).alias("purchases")) for k, v in CHANNELS.items()
    ])).alias("_c")).select("segment", "_c.*")
    g = long.groupBy("segment", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.avg("purchases").alias("mean_purchases"), F.sum("purchases").cast("bigint").alias("total_purchases"))
    return g.withColumn("share", F.try_divide(F.col("total_purchases").cast("double"), F.sum("total_purchases").over(Window.partitionBy("segment"))))


CHANNEL_PURCHASE_MEANS_SQL = "WITH p AS (" + SHOPPER_FEATURES_SQL + """),
s AS (
  SELECT 'all' AS segment, * FROM p UNION ALL SELECT 'genz', * FROM p WHERE cohort = 'genz'
  UNION ALL SELECT 'millennial', * FROM p WHERE cohort = 'millennial' UNION ALL SELECT 'accepted_any', * FROM p WHERE accepted_any = 1
),
l AS (
  SELECT segment, 'Deals' AS channel, NumDealsPurchases AS x FROM s UNION ALL SELECT segment, 'Web', NumWebPurchases FROM s
  UNION ALL SELECT segment, 'Catalog', NumCatalogPurchases FROM s UNION ALL SELECT segment, 'Store', NumStorePurchases FROM s
),
g AS (SELECT segment, channel, count(*) AS n, avg(x) AS mean_purchases, CAST(sum(x) AS BIGINT) AS total_purchases FROM l GROUP BY 1, 2)
SELECT *, total_purchases / sum(total_purchases) OVER (PARTITION BY segment) AS share FROM g
"""

# ---------------------------------------------------------------- linear models


def _coef_rows(fit, extra=()) -> list[tuple]:
    return [r + tuple(extra) for r in fit.coefficient_rows()]


def web_visits_ols_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly web visits on campaign acceptances and response, for all customers and each cohort, in one pass."""
    samples = prepared(spark, data_dir).withColumn("sample", F.explode(F.array(F.lit("all"), F.col("cohort"))))
    fits = ols_by(samples, "sample", "NumWebVisitsMonth", CAMPAIGNS + ["Response"])
    return fits.select("sample", "term", "estimate", "std_error", "t_value", "p_value", "n", "adj_r2")


LPM_TERMS = ["income", "Kidhome", "Teenhome", "Recency"] + MNT + PURCHASES + ["NumWebVisitsMonth", "Response"]


def complain_lpm_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear probability model of complaints with HC3 errors, a joint Wald test of
    Recency and Response, and the range of fitted values."""
    p = prepared(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    fit = ols(p, "Complain", LPM_TERMS)
    v = hc_covariance(fit, p, "HC3")
    se_hc3 = np.sqrt(np.maximum(np.diag(v), 0.0))
    t = fit.beta / np.where(se_hc3 > 0, se_hc3, np.nan)
    pv = vec(t_two_sided, t, np.full_like(t, fit.df_resid, dtype=float))
    wf, wp = wald_f(fit, v, ["Recency", "Response"])
    rng = p.agg(F.min(fit.prediction()), F.max(fit.prediction())).collect()[0]
    p.unpersist()
    rows = []
    for i, term in enumerate(fit.terms):
        rows.append((term, float(fit.beta[i]), float(fit.std_error[i]), float(se_hc3[i]), _f(t[i]), _f(pv[i]), _f(wf), _f(wp), float(rng[0]), float(rng[1])))
    return spark.createDataFrame(rows, "term string, estimate double, se_ols double, se_hc3 double, t_hc3 double, p_hc3 double, wald_f double, wald_p double, fitted_min double, fitted_max double")


def _f(v):
    v = float(v)
    return None if math.isnan(v) or math.isinf(v) else v


ELASTICITY_TERMS = ["ln_income", "Kidhome", "Teenhome", "total_purchases", "purchasesq"]
DEFAULT_CASES = [(1, 10.5, 0, 0, 10), (2, 11.0, 1, 0, 20), (3, 10.0, 1, 1, 5), (4, 11.5, 0, 1, 30)]


def expenditure_elasticity_ols(spark: SparkSession, data_dir: str, cases: DataFrame | None = None) -> DataFrame:
    """Log-log expenditure model with 95% and 99% intervals, and predictions for given cases."""
    fit = ols(prepared(spark, data_dir), "ln_expenditure", ELASTICITY_TERMS)
    lo95, hi95 = fit.interval(0.95)
    lo99, hi99 = fit.interval(0.99)
    rows = [("coef", t, None, float(b), float(s), float(a), float(b2), float(c), float(d))
            for t, b, s, a, b2, c, d in zip(fit.terms, fit.beta, fit.std_error, lo95, hi95, lo99, hi99)]
    coef = spark.createDataFrame(rows, "kind string, term string, case_id bigint, estimate double, std_error double, lo95 double, hi95 double, lo99 double, hi99 double")
    cases = cases if cases is not None else spark.createDataFrame(DEFAULT_CASES, "case_id bigint, ln_income double, Kidhome int, Teenhome int, total_purchases int")
    cases = cases.withColumn("purchasesq", F.col("total_purchases") * F.col("total_purchases"))
    pred = cases.select(
        F.lit("case").alias("kind"), F.lit(None).cast("string").alias("term"), F.col("case_id").cast("bigint"), fit.prediction().alias("estimate"),
        *[F.lit(None).cast("double").alias(c) for c in ["std_error", "lo95", "hi95", "lo99", "hi99"]],
    )
    return coef.unionByName(pred)


SHARED_DESIGN = ["income", "Kidhome", "Teenhome", "Recency", "phd", "accepted_any", "last30"]


def outcomes_shared_design_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven outcomes on one shared design, all fitted from a single pass over the rows."""
    fits = ols_many(prepared(spark, data_dir), MNT + ["expenditure"], SHARED_DESIGN)
    rows = []
    for y, fit in fits.items():
        if fit is not None:
            rows += [(y,) + r + (fit.n, fit.r2) for r in fit.coefficient_rows()]
    return spark.createDataFrame(rows, "outcome string, term string, estimate double, std_error double, t_value double, p_value double, n bigint, r2 double")


TRIPLE_OUTCOMES = ["Recency", "ln_income", "ln_expenditure"] + PURCHASES + ["NumWebVisitsMonth"]
TRIPLE_TERMS = ["phd", "genz", "phd:genz", "accepted_any", "phd:accepted_any", "genz:accepted_any", "phd:genz:accepted_any"]


def campaign_triple_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saturated PhD x genz x campaign-acceptance model for eight outcomes in one pass;
    terms aliased by an empty cell are reported with null estimates."""
    p = prepared(spark, data_dir).withColumn("genz", (F.col("Year_Birth") > 2000).cast("int"))
    ph, gz, ac = F.col("phd"), F.col("genz"), F.col("accepted_any")
    d = p.select(*TRIPLE_OUTCOMES, ph.alias("phd"), gz.alias("genz"), (ph * gz).alias("phd:genz"), ac.alias("accepted_any"),
                 (ph * ac).alias("phd:accepted_any"), (gz * ac).alias("genz:accepted_any"), (ph * gz * ac).alias("phd:genz:accepted_any"))
    fits = ols_many(d, TRIPLE_OUTCOMES, TRIPLE_TERMS)
    rows = []
    for y, fit in fits.items():
        if fit is None:
            continue
        est = dict(zip(fit.terms, zip(fit.beta, fit.std_error)))
        for t in [INTERCEPT] + TRIPLE_TERMS:
            b, s = est.get(t, (None, None))
            rows.append((y, t, None if b is None else float(b), None if s is None else float(s), fit.n))
    return spark.createDataFrame(rows, "outcome string, term string, estimate double, std_error double, n bigint")


def expenditure_breusch_pagan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studentised Breusch-Pagan test: n R2 of squared residuals on the regressors."""
    p = prepared(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    fit = ols(p, "ln_expenditure", ELASTICITY_TERMS)
    k = fit.p

    def fn(design, e, y):
        z = e * e
        return np.concatenate([[len(z), z.sum(), (z * z).sum()], design.T @ z])

    v = residual_sums(fit, p, fn, 3 + k)
    p.unpersist()
    n, sz, szz, xz = v[0], v[1], v[2], v[3:]
    xtx = np.linalg.inv(fit.xtx_inv)
    g = np.linalg.solve(xtx, xz)
    sse = szz - g @ xz
    sst = szz - sz * sz / n
    r2 = 1 - sse / sst if sst > 0 else float("nan")
    stat = n * r2
    dfree = k - 1
    return spark.createDataFrame([(int(n), float(stat), dfree, float(chi2_sf(stat, dfree)))], "n bigint, bp_statistic double, df int, p_value double")


# ---------------------------------------------------------------- binary choice

BINARY_TERMS = ["NumDealsPurchases"] + CAMPAIGNS + ["Response", "Recency"]
DUMMY_TERMS = set(CAMPAIGNS + ["Response"])


def _binary_fits(p: DataFrame) -> dict:
    fits = {}
    for link in ["logit", "probit"]:
        fit = fit_glm(p, "Complain", BINARY_TERMS, "binomial", link, persist=False)
        if fit.exists:
            fits[link] = fit
    return fits


def complain_logit_probit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit and probit models of complaints with likelihood-ratio tests against the null model."""
    p = prepared(spark, data_dir).select("Complain", *BINARY_TERMS).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for link, fit in _binary_fits(p).items():
        lr = 2 * (fit.loglik - fit.loglik_null)
        lr_p = float(chi2_sf(lr, len(BINARY_TERMS)))
        rows += [(link,) + r + (fit.n, fit.loglik, fit.mcfadden_r2, lr, lr_p) for r in fit.coefficient_rows()]
    p.unpersist()
    return spark.createDataFrame(rows, "link string, term string, estimate double, std_error double, z_value double, p_value double, n bigint, loglik double, mcfadden_r2 double, lr_stat double, lr_p double")


def _cdf(link: str, eta):
    from quarry.operators.glm import mean_of

    return mean_of(link, eta)


def _pdf(link: str, eta):
    if link == "logit":
        m = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        return m * (F.lit(1.0) - m)
    return F.exp(-eta * eta / 2.0) / math.sqrt(2 * math.pi)


def complain_marginal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average partial effects on the complaint probability: discrete change for the 0/1
    regressors, mean of b_j f(eta) for the others; one aggregate per link."""
    p = prepared(spark, data_dir).select("Complain", *BINARY_TERMS).persist(StorageLevel.MEMORY_AND_DISK)
    fits = _binary_fits(p)
    rows = p.dropna(subset=["Complain"] + BINARY_TERMS)
    parts = []
    for link, fit in fits.items():
        eta = fit.eta()
        exprs = []
        for t in BINARY_TERMS:
            b = float(fit.beta[fit.terms.index(t)])
            if t in DUMMY_TERMS:
                base = eta - F.lit(b) * F.col(t).cast("double")
                exprs.append(F.avg(_cdf(link, base + F.lit(b)) - _cdf(link, base)).alias(t))
            else:
                exprs.append(F.avg(F.lit(b) * _pdf(link, eta)).alias(t))
        agg = rows.agg(*exprs)
        parts.append(agg.select(F.lit(link).alias("link"), F.inline(F.array(*[
            F.struct(F.lit(t).alias("term"), F.col(t).alias("ape")) for t in BINARY_TERMS]))))
    p.unpersist()
    if not parts:
        return spark.createDataFrame([], "link string, term string, ape double")
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def complain_confusion_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and accuracy, precision, recall and F1 of the complaint logit at 0.5."""
    p = prepared(spark, data_dir).select("Complain", *BINARY_TERMS).persist(StorageLevel.MEMORY_AND_DISK)
    fit = fit_glm(p, "Complain", BINARY_TERMS, "binomial", "logit", persist=False)
    if not fit.exists:
        p.unpersist()
        return spark.createDataFrame([], "tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, precision double, recall double, f1 double")
    rows = p.dropna(subset=["Complain"] + BINARY_TERMS)
    return confusion_metrics(rows, "Complain", F.when(fit.mean() >= threshold, 1).otherwise(0))


DEMOGRAPHICS = ["Year_Birth", "income", "Kidhome", "Teenhome", "purchasesq", "Recency"]
DEMOGRAPHIC_LEVELS = ["Education", "Marital_Status"]


def varying_levels(df: DataFrame, label: str, factors: list[str]) -> list[list[str]]:
    """Sorted levels of each factor after rows of levels with a single outcome are dropped, until none remain.

    Works on one row per combination of levels, as dropping a level of one factor may leave a single outcome in another.
    """
    cells = df.groupBy(*factors).agg(F.min(label).alias("low"), F.max(label).alias("high")).collect()
    while True:
        levels = [sorted({c[f] for c in cells}) for f in factors]
        steady = {(f, v) for f, values in zip(factors, levels) for v in values
                  if len({y for c in cells if c[f] == v for y in (c["low"], c["high"])}) == 1}
        if not steady:
            return levels
        cells = [c for c in cells if not any((f, c[f]) in steady for f in factors)]


def partial_effects(df: DataFrame, fit: GlmFit, dummies: set[str]) -> tuple[np.ndarray, np.ndarray]:
    """Average partial effect of every slope of a binary model, and its standard error by the delta method.

    A dummy's effect is the mean change of the probability as it goes from 0 to 1, another term's is the mean derivative.
    """
    xs, beta, link = fit.terms[1:], fit.beta, fit.link
    p = len(beta)

    def sums(x):
        design = np.column_stack([np.ones(len(x)), x])
        eta = design @ beta
        density = binary_density(link, eta)
        slope = density * (1 - 2 * binary_mean(link, eta)) if link == "logit" else -eta * density
        out = [[len(x)]]
        for j, name in enumerate(xs, 1):
            if name in dummies:
                ends = [design.copy(), design.copy()]
                ends[0][:, j], ends[1][:, j] = 0.0, 1.0
                effect = binary_mean(link, ends[1] @ beta).sum() - binary_mean(link, ends[0] @ beta).sum()
                gradient = binary_density(link, ends[1] @ beta) @ ends[1] - binary_density(link, ends[0] @ beta) @ ends[0]
            else:
                effect = beta[j] * density.sum()
                gradient = beta[j] * (slope @ design)
                gradient[j] += density.sum()
            out.append([effect, *gradient])
        return np.concatenate(out)

    found = batch_sums(df, xs, sums, 1 + len(xs) * (1 + p))
    effects = found[1:].reshape(len(xs), 1 + p) / found[0]
    gradients = effects[:, 1:]
    return effects[:, 0], np.sqrt(np.einsum("ij,jk,ik->i", gradients, fit.cov, gradients))


def complain_demographic_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit and probit models of complaints on demographics: estimates, average partial effects, AIC, BIC and a Wald test.

    Numeric terms are standardised for the fit and reported in their own
    units. A model whose maximum-likelihood estimate does not exist or is not
    unique gives no rows.
    """
    schema = ("link string, term string, estimate double, std_error double, ape double, ape_se double, n bigint, loglik double,"
              " aic double, bic double, wald_chi2 double, wald_p double")
    rows = []
    with persisted(prepared(spark, data_dir).select("Complain", *DEMOGRAPHICS, *DEMOGRAPHIC_LEVELS).dropna()) as complete:
        levels = varying_levels(complete, "Complain", DEMOGRAPHIC_LEVELS)
        if not all(levels):
            return spark.createDataFrame([], schema)
        kept = complete.where(F.col(DEMOGRAPHIC_LEVELS[0]).isin(levels[0]) & F.col(DEMOGRAPHIC_LEVELS[1]).isin(levels[1]))
        moments = kept.agg(*[F.avg(c) for c in DEMOGRAPHICS], *[F.stddev_pop(c) for c in DEMOGRAPHICS]).collect()[0]
        means, scales = np.array(moments, dtype=float).reshape(2, -1)
        if not scales.all():
            return spark.createDataFrame([], schema)
        dummies = {f"{f}={v}": F.col(f) == v for f, values in zip(DEMOGRAPHIC_LEVELS, levels) for v in values[1:]}
        # Level names may hold characters that mean something in a column name, so the terms are numbered.
        numeric = [((F.col(c) - m) / s) for c, m, s in zip(DEMOGRAPHICS, means.tolist(), scales.tolist())]
        xs = [f"x{i}" for i in range(len(numeric) + len(dummies))]
        design = kept.select("Complain", *[c.cast("double").alias(x) for x, c in zip(xs, [*numeric, *dummies.values()])])
        back = np.eye(len(xs) + 1)
        back[range(1, len(means) + 1), range(1, len(means) + 1)] = 1 / scales
        back[0, 1:len(means) + 1] = -means / scales
        units = np.concatenate([scales, np.ones(len(dummies))])
        with persisted(design) as x:
            for link in ["logit", "probit"]:
                fit = fit_glm(x, "Complain", xs, "binomial", link, max_iter=100, tol=1e-13, persist=False)
                if not fit.exists or np.linalg.cond(fit.cov) > 1e12:
                    continue
                effects, errors = partial_effects(x, fit, set(xs[len(means):]))
                wald = float(fit.beta[1:] @ np.linalg.solve(fit.cov[1:, 1:], fit.beta[1:]))
                p = len(fit.beta)
                shared = (fit.n, fit.loglik, 2 * p - 2 * fit.loglik, p * math.log(fit.n) - 2 * fit.loglik, wald, float(chi2_sf(wald, p - 1)))
                estimates = zip((back @ fit.beta).tolist(), np.sqrt(np.diag(back @ fit.cov @ back.T)).tolist())
                apes = [(None, None), *zip((effects / units).tolist(), (errors / units).tolist())]
                rows += [(link, t, *e, *a, *shared) for t, e, a in zip([INTERCEPT, *DEMOGRAPHICS, *dummies], estimates, apes)]
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- panel

PANEL_TERMS = ["ln_income", "Kidhome", "Teenhome", "total_purchases"]
PANEL_COLUMNS = ["income", "Kidhome", "Teenhome", "Recency", "expenditure", "Response", "Z_CostContact"]


def shopper_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel by enrolment year: entities, periods, balance and where each column varies."""
    p = prepared(spark, data_dir)
    per = p.groupBy("yr_customer").agg(
        F.count(F.lit(1)).alias("periods"),
        *[F.min(c).alias(f"min_{c}") for c in PANEL_COLUMNS], *[F.max(c).alias(f"max_{c}") for c in PANEL_COLUMNS],
        *[F.avg(c).alias(f"avg_{c}") for c in PANEL_COLUMNS],
    )
    agg = per.agg(
        F.count(F.lit(1)).alias("n_entities"), F.sum("periods").alias("n_obs"), F.min("periods").alias("min_periods"), F.max("periods").alias("max_periods"),
        *[F.max(F.col(f"max_{c}") > F.col(f"min_{c}")).alias(f"w_{c}") for c in PANEL_COLUMNS],
        *[(F.max(f"avg_{c}") > F.min(f"avg_{c}")).alias(f"b_{c}") for c in PANEL_COLUMNS],
    )
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("n_entities").cast("bigint").alias("n_entities"), F.col("n_obs").cast("bigint").alias("n_obs"),
                 F.col("min_periods").cast("bigint").alias("min_periods"), F.col("max_periods").cast("bigint").alias("max_periods"),
                 (F.col("min_periods") == F.col("max_periods")).alias("balanced"),
                 F.coalesce(F.col(f"w_{c}"), F.lit(False)).alias("within_varies"), F.coalesce(F.col(f"b_{c}"), F.lit(False)).alias("between_varies"))
        for c in PANEL_COLUMNS])))


def _panel_frames(spark, data_dir):
    p = prepared(spark, data_dir).select("ID", "yr_customer", "ln_expenditure", *PANEL_TERMS).dropna()
    p = p.persist(StorageLevel.MEMORY_AND_DISK)
    cols = ["ln_expenditure"] + PANEL_TERMS
    means = p.groupBy("yr_customer").agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    within = p.join(F.broadcast(means), "yr_customer").select("ID", "yr_customer", *[(F.col(c) - F.col(f"_m_{c}")).alias(c) for c in cols])
    ranked = global_rank(p, [F.col("yr_customer").asc(), F.col("ID").asc()], "_t")
    prev = ranked.select((F.col("_t") + 1).alias("_t"), "yr_customer", *[F.col(c).alias(f"_p_{c}") for c in cols])
    diff = ranked.join(prev, ["_t", "yr_customer"]).select("_t", "ID", "yr_customer", *[(F.col(c) - F.col(f"_p_{c}")).alias(c) for c in cols])
    return p, within, diff


def _panel_fits(spark, data_dir):
    p, within, diff = _panel_frames(spark, data_dir)
    out = {}
    pooled = ols(p, "ln_expenditure", PANEL_TERMS)
    out["pooled"] = (pooled, p, pooled.sigma2)
    w = ols(within, "ln_expenditure", PANEL_TERMS, intercept=False)
    n_entities = p.select("yr_customer").distinct().count()
    dof = w.n - n_entities - w.p
    out["within"] = (w, within, w.sse / dof if dof > 0 else float("nan"))
    fd = ols(diff, "ln_expenditure", PANEL_TERMS)
    out["first_difference"] = (fd, diff, fd.sigma2)
    return out, p


def expenditure_panel_estimators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled, within and first-difference estimates with entity-clustered errors."""
    fits, p = _panel_fits(spark, data_dir)
    rows = []
    for model, (fit, frame, s2) in fits.items():
        se = np.sqrt(np.maximum(np.diag(fit.xtx_inv) * s2, 0.0))
        sc = np.sqrt(np.maximum(np.diag(cluster_covariance(fit, frame, "yr_customer")), 0.0))
        rows += [(model, t, float(b), _f(s), _f(c), fit.n) for t, b, s, c in zip(fit.terms, fit.beta, se, sc)]
    p.unpersist()
    return spark.createDataFrame(rows, "model string, term string, estimate double, std_error double, se_cluster double, n bigint")


def expenditure_panel_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hausman test of within against pooled slopes, and a Breusch-Godfrey test of
    first-order serial correlation in the within residuals (rows ordered by id per entity)."""
    fits, p = _panel_fits(spark, data_dir)
    pooled, _, s2p = fits["pooled"]
    within, wframe, s2w = fits["within"]
    shared = [t for t in within.terms if t in pooled.terms]
    bi = [pooled.terms.index(t) for t in shared]
    wi = [within.terms.index(t) for t in shared]
    d = within.beta[wi] - pooled.beta[bi]
    vdiff = (within.xtx_inv * s2w)[np.ix_(wi, wi)] - (pooled.xtx_inv * s2p)[np.ix_(bi, bi)]
    h = float(d @ np.linalg.pinv(vdiff) @ d)
    rows = [("hausman", h, len(shared), float(chi2_sf(abs(h), len(shared))))]
    e = wframe.select("ID", "yr_customer", *PANEL_TERMS, (F.col("ln_expenditure") - within.prediction()).alias("e"))
    ranked = global_rank(e, [F.col("yr_customer").asc(), F.col("ID").asc()], "_t")
    lagged = with_earlier(ranked, "_t", "yr_customer", "e", 1, "earlier").withColumn("e_lag", F.col("earlier")[0])
    aux = ols(lagged, "e", PANEL_TERMS + ["e_lag"])
    bg = aux.n * aux.r2
    rows.append(("breusch_godfrey", float(bg), 1, float(chi2_sf(bg, 1))))
    p.unpersist()
    return spark.createDataFrame(rows, "test string, statistic double, df int, p_value double")


def expenditure_serial_correlation(spark: SparkSession, data_dir: str, lags: int = 4) -> DataFrame:
    """Breusch-Godfrey tests of the first-difference expenditure model for serial correlation over 1 to ``lags`` lags.

    Residuals before an entity's first difference count as 0. One pass over the
    rows yields the moments of all auxiliary regressions. Statistics are null
    when the model fits every difference exactly; without differences there are
    no rows.
    """
    p, _, diff = _panel_frames(spark, data_dir)
    fit = ols(diff, "ln_expenditure", PANEL_TERMS)
    schema = "lags int, n bigint, chi2 double, p_value double"
    if fit is None:
        p.unpersist()
        return spark.createDataFrame([], schema)
    residuals = diff.select("_t", "yr_customer", *PANEL_TERMS, (F.col("ln_expenditure") - fit.prediction()).alias("e"))
    earlier = with_earlier(residuals, "_t", "yr_customer", "e", lags, "earlier")
    names = [f"e{k}" for k in range(1, lags + 1)]
    rows = earlier.select("e", *PANEL_TERMS, *[F.coalesce(F.col("earlier")[k], F.lit(0.0)).alias(c) for k, c in enumerate(names)])
    n, mean, cov = shifted_moments(rows, ["e", *PANEL_TERMS, *names])
    p.unpersist()
    found, exact = [], fit.sse <= 1e-20 * max(fit.sst, 1e-300)
    for k in range(1, lags + 1):
        used = 1 + len(PANEL_TERMS) + k
        chi2 = None if exact else max(0.0, n * solve_from_moments("e", PANEL_TERMS + names[:k], n, mean[:used], cov[:used, :used], True).r2)
        found.append((k, n, chi2, None if exact else float(chi2_sf(chi2, k))))
    return spark.createDataFrame(found, schema)


def expenditure_lowess(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOWESS of log expenditure on total purchases (span 2/3, three robustness passes)."""
    return lowess(prepared(spark, data_dir), "total_purchases", "ln_expenditure").withColumnRenamed("x", "total_purchases")


STUDY_PARTS = {
    "shopper_describe_by_response": shopper_describe_by_response,
    "cohort_welch_tests": cohort_welch_tests,
    "channel_purchase_means": channel_purchase_means,
    "web_visits_ols_by_cohort": web_visits_ols_by_cohort,
    "complain_lpm_robust": complain_lpm_robust,
    "complain_logit_probit": complain_logit_probit,
    "complain_marginal_effects": complain_marginal_effects,
    "complain_confusion_metrics": complain_confusion_metrics,
    "campaign_triple_difference": campaign_triple_difference,
    "expenditure_elasticity_ols": expenditure_elasticity_ols,
    "outcomes_shared_design_ols": outcomes_shared_design_ols,
    "expenditure_breusch_pagan": expenditure_breusch_pagan,
    "shopper_panel_profile": shopper_panel_profile,
    "expenditure_panel_estimators": expenditure_panel_estimators,
    "expenditure_panel_tests": expenditure_panel_tests,
    "expenditure_serial_correlation": expenditure_serial_correlation,
    "expenditure_lowess": expenditure_lowess,
}


def marketing_econometrics_study(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole campaign study: prepared features, tests and every model table written under one folder."""
    folder = job_folder(spark, "marketing_econometrics_study", output_dir)
    shopper_features(spark, data_dir, sub(folder, "features"))
    rows = []
    for name, fn in STUDY_PARTS.items():
        write_table(fn(spark, data_dir), sub(folder, name))
        rows.append((name, spark.read.parquet(sub(folder, name)).count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")
