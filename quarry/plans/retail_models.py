"""Retail models: least squares, penalised fits, GLMs, a regression tree and the
held-out comparison of all of them on the enriched daily sales."""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_sf
from quarry.functions.exprs import seeded_unit
from quarry.operators import penalized as pen
from quarry.operators.evaluation import regression_metrics
from quarry.operators.glm import fit_glm, fit_multinomial, poisson_deviance
from quarry.operators.linear import INTERCEPT, add_dummies, ols
from quarry.operators.ranks import auc_from_scores, roc_points
from quarry.plans.retail import ENRICHED_SALES_CTE
from quarry.session import job_folder
from quarry.sources import retail as src
from quarry.sources.common import persisted, sub, write_table

ROW_KEY = ["date", "product_identifier", "outlet", "department_identifier", "category_of_product", "state", "sales"]


def factor_levels(df: DataFrame, factors: list[str]) -> dict[str, list[str]]:
    """Levels of each factor in one small aggregate (alphabetical, baseline first)."""
    row = df.agg(*[F.collect_set(f).alias(f) for f in factors]).collect()[0]
    return {f: sorted(row[f]) for f in factors}


def design(df: DataFrame, factors: list[str], levels: dict[str, list[str]] | None = None) -> tuple[DataFrame, list[str], dict]:
    """sell_price plus treatment dummies of each factor, in term order."""
    levels = levels or factor_levels(df, factors)
    terms = ["sell_price"]
    for f in factors:
        df, names = add_dummies(df, f, levels[f])
        terms += names
    return df, terms, levels


def cached_design(rows: DataFrame, y: str, factors: list[str]) -> tuple[DataFrame, list[str], dict]:
    """The design (y, sell_price, dummies) cached and materialised, built from one
    computation of the input rows."""
    with persisted(rows.select(y, "sell_price", *factors)) as cached:
        d, terms, levels = design(cached, factors)
        d = d.select(y, *terms).persist(StorageLevel.MEMORY_AND_DISK)
        d.count()
    return d, terms, levels


def _rows(spark, data_dir, required: list[str]) -> DataFrame:
    e = src.enriched_sales(spark, data_dir)
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return e.filter(cond)


def sales_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales on price and category, state and weekday dummies; aliased terms dropped."""
    with persisted(_rows(spark, data_dir, ["sales", "sell_price", "state"])) as rows:
        d, terms, _ = design(rows, ["category_of_product", "state", "weekday"])
        fit = ols(d, "sales", terms)
    out = [r + (fit.n, fit.r2) for r in fit.coefficient_rows()]
    return spark.createDataFrame(out, "term string, estimate double, std_error double, t_value double, p_value double, n bigint, r2 double")


PENALTIES = {"ridge": 0.0, "lasso": 1.0, "elastic_net": 0.1}


def sales_penalized_fits(spark: SparkSession, data_dir: str, lam: float = 4.0) -> DataFrame:
    """Ridge, lasso and elastic net of daily sales on price, category and weekday at one penalty."""
    with persisted(_rows(spark, data_dir, ["sales", "sell_price"])) as rows:
        d, terms, _ = design(rows, ["category_of_product", "weekday"])
        m = pen.moments(d, "sales", terms)
    out = []
    for model, alpha in PENALTIES.items():
        b0, beta = pen.solve_penalized(m, lam, alpha)
        out += pen.coefficient_rows(model, terms, b0, beta)
    return spark.createDataFrame(out, "model string, term string, estimate double")


def ridge_path(lo: float = 1e-2, hi: float = 1e10, k: int = 100) -> list[float]:
    return [float(v) for v in np.logspace(math.log10(hi), math.log10(lo), k)]


def sales_ridge_tuning(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """10-fold cross-validated ridge penalty over a path of 100 values, refit on all rows."""
    with persisted(_rows(spark, data_dir, ["sales", "sell_price"])) as rows:
        d, terms, _ = design(rows, ["category_of_product", "weekday"])
        fold = F.floor(seeded_unit(seed, *ROW_KEY) * folds).cast("int")
        errors, best, (b0, beta) = pen.tune_ridge(d.withColumn("_fold", fold), "sales", terms, "_fold", ridge_path())
    rows_out = [(lam, mse, se, lam == best, None, None) for lam, mse, se in errors]
    rows_out += [(best, None, None, True, t, float(v)) for t, v in zip([INTERCEPT, *terms], [b0, *beta])]
    return spark.createDataFrame(rows_out, "lambda double, cv_mse double, cv_se double, selected boolean, term string, estimate double")


def sales_poisson_rate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson regression of daily units on price, category and weekday, as rate ratios; no rows where no estimate exists."""
    rows = _rows(spark, data_dir, ["sales", "sell_price"]).filter(F.col("sales") >= 0)
    d, terms, _ = cached_design(rows, "sales", ["category_of_product", "weekday"])
    fit = fit_glm(d, "sales", terms, "poisson", "log", persist=False)
    dev = poisson_deviance(d, fit)
    d.unpersist()
    out = [(t, b, math.exp(b), s, z, p, fit.n, dev, fit.mcfadden_r2) for t, b, s, z, p in fit.coefficient_rows() if fit.exists]
    return spark.createDataFrame(out, "term string, estimate double, rate_ratio double, std_error double, z_value double, p_value double, n bigint, deviance double, mcfadden_r2 double")


def _sold_design(spark, data_dir):
    return cached_design(_rows(spark, data_dir, ["sold", "sell_price"]), "sold", ["category_of_product", "weekday"])


def sold_flag_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of any unit sold on price, category and weekday, with AUC.

    No rows where no estimate exists: with one outcome only, or where a term
    tells the outcomes apart completely.
    """
    d, terms, _ = _sold_design(spark, data_dir)
    fit = fit_glm(d, "sold", terms, "binomial", "logit", persist=False)
    auc = auc_from_scores(d.withColumn("_p", fit.mean()), "sold", "_p").collect()[0]["auc"]
    d.unpersist()
    out = [r + (fit.n, fit.mcfadden_r2, auc) for r in fit.coefficient_rows() if fit.exists]
    return spark.createDataFrame(out, "term string, estimate double, std_error double, z_value double, p_value double, n bigint, mcfadden_r2 double, auc double")


def sold_flag_roc_curve(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """True and false positive rates of the sold-flag logit at each distinct fitted probability; no rows where no estimate exists."""
    d, terms, _ = _sold_design(spark, data_dir)
    fit = fit_glm(d, "sold", terms, "binomial", "logit", persist=False)
    folder = job_folder(spark, "sold_flag_roc_curve", output_dir)
    write_table(roc_points(d.withColumn("_p", fit.mean()), "sold", "_p").where(F.lit(fit.exists)), sub(folder, "roc"))
    d.unpersist()
    return spark.read.parquet(sub(folder, "roc"))


def sold_flag_deviance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential deviance of the sold-flag logit as price, category and weekday enter; null from the first model without an estimate."""
    d, terms, levels = _sold_design(spark, data_dir)
    cat = [t for t in terms if t.startswith("category_of_product")]
    wk = [t for t in terms if t.startswith("weekday")]
    steps = [("NULL", []), ("sell_price", ["sell_price"]), ("category_of_product", ["sell_price"] + cat), ("weekday", ["sell_price"] + cat + wk)]
    out = []
    prev = None
    for i, (name, xs) in enumerate(steps):
        if xs:
            fit = fit_glm(d, "sold", xs, "binomial", "logit", persist=False)
            dev, n = fit.deviance if fit.exists else None, fit.n
        else:
            head = d.agg(F.count(F.lit(1)).alias("n"), F.avg("sold").alias("m")).collect()[0]
            n, m = int(head["n"]), float(head["m"])
            dev = -2.0 * n * (m * math.log(m) + (1 - m) * math.log(1 - m)) if 0 < m < 1 else 0.0
        k = len(xs) + 1
        if prev is None:
            out.append((i, name, None, None, n - k, dev, None))
        else:
            dfree = k - prev[1]
            drop = prev[0] - dev if None not in (prev[0], dev) else None
            out.append((i, name, dfree, drop, n - k, dev, chi2_sf(drop, dfree) if dfree > 0 and drop is not None else None))
        prev = (dev, k)
    d.unpersist()
    return spark.createDataFrame(out, "step int, term string, df int, deviance_drop double, resid_df bigint, resid_deviance double, p_value double")


def multiclass_auc(scored: DataFrame, label: str, prob_cols: dict) -> float:
    """Hand and Till's mean over class pairs (i, j) of (A(i|j) + A(j|i)) / 2.

    All ordered pairs are scored in one grouped AUC pass: each row is
    repeated once per pair its class belongs to, with that pair's score.
    """
    classes = sorted(prob_cols)
    variants = []
    for i in classes:
        for j in classes:
            if i == j:
                continue
            variants.append(F.when(F.col(label).isin(i, j), F.struct(
                F.lit(f"{i}|{j}").alias("pair"), (F.col(label) == i).cast("int").alias("y"), F.col(prob_cols[i]).alias("s"))))
    long = scored.select(F.explode(F.filter(F.array(*variants), lambda v: v.isNotNull())).alias("v")).select("v.*")
    aucs = {r["pair"]: r["auc"] for r in auc_from_scores(long, "y", "s", ["pair"]).collect()}
    vals = []
    for a in range(len(classes)):
        for b in range(a + 1, len(classes)):
            i, j = classes[a], classes[b]
            vals.append((aucs[f"{i}|{j}"] + aucs[f"{j}|{i}"]) / 2.0)
    return float(np.mean(vals)) if vals else float("nan")


def sales_band_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class logit of sales band on price and category against the zero-sales band; no rows where no estimate exists."""
    d, terms, _ = cached_design(_rows(spark, data_dir, ["sales_band", "sell_price"]), "sales_band", ["category_of_product"])
    fit = fit_multinomial(d, "sales_band", terms)
    probs = fit.probabilities()
    scored = d.select("sales_band", *[p.alias(f"_p{c}") for p, c in zip(probs, fit.classes)])
    mauc = multiclass_auc(scored, "sales_band", {c: f"_p{c}" for c in fit.classes})
    d.unpersist()
    se = np.sqrt(np.maximum(np.diag(fit.cov), 0.0))
    from quarry.functions.distributions import norm_sf

    out = []
    p = len(fit.terms)
    r2 = 1.0 - fit.loglik / fit.loglik_null
    for k in range(len(fit.classes) - 1 if fit.exists else 0):
        for i, t in enumerate(fit.terms):
            b = float(fit.beta[k, i])
            s = float(se[k * p + i])
            z = b / s if s > 0 else None
            out.append((int(fit.classes[k + 1]), t, b, s, z, (2 * norm_sf(abs(z)) if z is not None else None), fit.n, r2, mauc))
    return spark.createDataFrame(out, "band int, term string, estimate double, std_error double, z_value double, p_value double, n bigint, mcfadden_r2 double, multiclass_auc double")


def _tree_pipeline(rows: DataFrame, factors: list[str], leaf: bool = True):
    """A regression tree on price and factors; each level of a factor, and one for unseen levels, has a bin of its own."""
    levels = rows.agg(*[F.count_distinct(f) for f in factors]).first()
    idx = [StringIndexer(inputCol=f, outputCol=f"{f}_idx", stringOrderType="alphabetAsc", handleInvalid="keep") for f in factors]
    vec = VectorAssembler(inputCols=["sell_price"] + [f"{f}_idx" for f in factors], outputCol="features")
    tree = DecisionTreeRegressor(labelCol="sales", featuresCol="features", maxDepth=6, maxBins=max(64, *(n + 1 for n in levels)), minInstancesPerNode=20, seed=7,
                                 leafCol="leaf" if leaf else "")
    return Pipeline(stages=idx + [vec, tree])


def sales_regression_tree(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """CART regression tree of daily sales on price, category, state and weekday (50/50 split);
    one row per leaf with its training size, prediction and held-out error, plus overall test RMSE and R2."""
    factors = ["category_of_product", "state", "weekday"]
    rows = _rows(spark, data_dir, ["sales", "sell_price", "state"]).withColumn(
        "split", F.when(seeded_unit(seed, *ROW_KEY) < 0.5, F.lit("train")).otherwise(F.lit("test"))
    )
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("split") == "train")
    model = _tree_pipeline(train, factors).fit(train)
    scored = model.transform(rows).withColumn("leaf", F.col("leaf").cast("int"))
    overall = regression_metrics(scored.filter(F.col("split") == "test"), "sales", "prediction").select(
        F.col("rmse").alias("test_rmse_all"), F.col("r2").alias("test_r2_all")
    )
    e = F.col("sales") - F.col("prediction")
    per_leaf = scored.groupBy("leaf").agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.first("prediction").alias("prediction"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.sqrt(F.avg(F.when(F.col("split") == "test", e * e))).alias("test_rmse"),
    )
    # One row per leaf: a small table, computed now so the cached rows can be released.
    leaves = per_leaf.crossJoin(F.broadcast(overall)).collect()
    rows.unpersist()
    return spark.createDataFrame(leaves, "leaf int, n_train bigint, prediction double, n_test bigint, test_rmse double, test_rmse_all double, test_r2_all double")


def retail_model_leaderboard(spark: SparkSession, data_dir: str, seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Fit eight retail models on a 75% split, score the held-out 25% and rank them:
    R2 and RMSE for the sales models, AUC for the classifiers (like with like).
    Models without an estimate are left out."""
    factors = ["category_of_product", "state", "weekday"]
    split = F.when(seeded_unit(seed, *ROW_KEY) < 0.75, F.lit("train")).otherwise(F.lit("test"))
    # Only these columns are kept: the dummies of a row take more room than the row, and are quick to make.
    base = _rows(spark, data_dir, ["sales", "sell_price", "state"]).select(
        "sales", "sold", "sales_band", "sell_price", *factors, split.alias("split")).persist(StorageLevel.MEMORY_AND_DISK)
    d, _, levels = design(base, factors)
    train, test = d.filter(F.col("split") == "train"), d.filter(F.col("split") == "test")
    cat = [f"category_of_product{lv}" for lv in levels["category_of_product"][1:]]
    st = [f"state{lv}" for lv in levels["state"][1:]]
    wk = [f"weekday{lv}" for lv in levels["weekday"][1:]]
    preds = {}
    full = ["sell_price"] + cat + st + wk
    fit = ols(train, "sales", full)
    preds["ols"] = fit.prediction()
    small = ["sell_price"] + cat + wk
    m = pen.moments(train, "sales", small)
    for name, alpha in PENALTIES.items():
        b0, beta = pen.solve_penalized(m, 4.0, alpha)
        preds[name] = pen.prediction(small, b0, beta)
    pois = fit_glm(train.filter(F.col("sales") >= 0), "sales", small, "poisson", "log", persist=False)
    if pois.exists:
        preds["poisson"] = pois.mean()
    tree = _tree_pipeline(train, factors, leaf=False).fit(train)
    preds["tree"] = F.col("prediction")
    # One scan of the held-out rows scores every model.
    scored = tree.transform(test).select("sales", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), expr.alias("_pred")) for name, expr in preds.items()])))
    reg = regression_metrics(scored, "sales", "_pred", ["model"])
    metrics = reg.select("model", F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in ["r2", "rmse"]])))
    logit = fit_glm(train, "sold", small, "binomial", "logit", persist=False)
    auc_logit = auc_from_scores(test.withColumn("_p", logit.mean()), "sold", "_p").where(F.lit(logit.exists)).select(F.lit("logit").alias("model"), F.lit("auc").alias("metric"), F.col("auc").alias("value"))
    multi = fit_multinomial(train.filter(F.col("sales_band").isNotNull()), "sales_band", ["sell_price"] + cat, persist=False)
    probs = multi.probabilities()
    mscored = test.filter(F.col("sales_band").isNotNull()).select("sales_band", *[p.alias(f"_p{c}") for p, c in zip(probs, multi.classes)])
    mauc = multiclass_auc(mscored, "sales_band", {c: f"_p{c}" for c in multi.classes})
    auc_multi = spark.createDataFrame([("multinomial", "auc", float(mauc))] if multi.exists else [], "model string, metric string, value double")
    allm = metrics.unionByName(auc_logit).unionByName(auc_multi)
    folder = job_folder(spark, "retail_model_leaderboard", output_dir)
    write_table(allm, sub(folder, "metrics"))
    base.unpersist()
    allm = spark.read.parquet(sub(folder, "metrics"))
    order = F.when(F.col("metric") == "rmse", F.col("value")).otherwise(-F.col("value"))
    w = Window.partitionBy("metric").orderBy(order.asc_nulls_last(), F.col("model"))
    return allm.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- demand


def product_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price elasticity of weekly units per product, with an intercept for each outlet.

    Sums of squares about each outlet's own means take the place of the
    intercepts, so two grouped aggregates fit every product at once. Products
    whose price never changes within an outlet give no row.
    """
    e = src.enriched_sales(spark, data_dir).where("week_id IS NOT NULL AND sell_price > 0 AND sales >= 0")
    weeks = e.groupBy("product_identifier", "outlet", "week_id").agg(F.min("sell_price").alias("price"), F.sum("sales").alias("units")).where("units > 0")
    x, y = F.ln("price"), F.ln("units")
    varies = F.min("price") < F.max("price")
    outlets = weeks.groupBy("product_identifier", "outlet").agg(
        F.count("*").alias("n"), F.regr_syy(y, x).alias("syy"),
        F.when(varies, F.regr_sxx(y, x)).alias("sxx"), F.when(varies, F.regr_sxy(y, x)).alias("sxy"),
    )
    products = outlets.groupBy("product_identifier").agg(
        F.sum("n").alias("n_weeks"), F.count("*").alias("n_outlets"), *[F.sum(c).alias(c) for c in ["sxx", "sxy", "syy"]]
    ).where("sxx > 0")
    slope, freedom = F.col("sxy") / F.col("sxx"), F.col("n_weeks") - F.col("n_outlets") - 1
    rest = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    error = F.when(freedom > 0, F.sqrt(F.try_divide(rest, freedom) / F.col("sxx")))
    return products.select("product_identifier", slope.alias("elasticity"), error.alias("std_error"), "n_weeks", "n_outlets")


PRODUCT_PRICE_ELASTICITY_SQL = ENRICHED_SALES_CTE + """,
weeks AS (
  SELECT product_identifier, outlet, ln(min(sell_price)) AS x, ln(sum(sales)) AS y
  FROM enriched WHERE week_id IS NOT NULL AND sell_price > 0 AND sales >= 0
  GROUP BY product_identifier, outlet, week_id HAVING sum(sales) > 0
),
centred AS (
  SELECT *, x - avg(x) OVER o AS dx, y - avg(y) OVER o AS dy, min(x) OVER o < max(x) OVER o AS varies
  FROM weeks WINDOW o AS (PARTITION BY product_identifier, outlet)
),
fits AS (
  SELECT product_identifier, count(*) AS n_weeks, count(DISTINCT outlet) AS n_outlets,
         sum(dx * dy) / sum(dx * dx) AS elasticity, sum(dx * dx) AS sxx, sum(dx * dy) AS sxy, sum(dy * dy) AS syy
  FROM centred GROUP BY product_identifier HAVING bool_or(varies)
)
SELECT product_identifier, elasticity,
       CASE WHEN n_weeks - n_outlets > 1 THEN sqrt(greatest(syy - elasticity * sxy, 0) / (n_weeks - n_outlets - 1) / sxx) END AS std_error,
       n_weeks, n_outlets
FROM fits
"""

#: A weekday's index counts as if this many more days had sold the category's mean.
STEADY_DAYS = 50


def sales_forecast(spark: SparkSession, data_dir: str, days: int = 28, output_dir: str | None = None) -> DataFrame:
    """Expected daily units of every product and outlet for the four weeks after a cutoff.

    The forecast is the series' mean times the weekday index of its category,
    both from sales up to the cutoff. Writes the model (``series`` and
    ``weekdays``), the ``forecast`` and a ``report`` with its error on the days
    after the cutoff beside that of the constant mean.
    """
    folder = job_folder(spark, "sales_forecast", output_dir)
    series = ["product_identifier", "outlet"]
    e = src.enriched_sales(spark, data_dir).where("sales >= 0").select(*series, F.col("category_of_product").alias("category"), "date", "sales")
    with persisted(e) as rows:
        last = rows.agg(F.max("date")).collect()[0][0]
        cutoff = F.date_sub(F.lit(last).cast("date"), days)
        known = rows.where(F.col("date") <= cutoff)
        write_table(known.groupBy(*series).agg(F.min("category").alias("category"), F.avg("sales").alias("mean_sales"), F.count("*").alias("n_days")), sub(folder, "series"))
        by_day = known.groupBy("category", F.weekday("date").alias("weekday")).agg(F.sum("sales").alias("sold"), F.count("*").alias("n"))
        all_days = Window.partitionBy("category")
        mean = F.sum("sold").over(all_days) / F.sum("n").over(all_days)
        index = F.try_divide((F.col("sold") + STEADY_DAYS * mean) / (F.col("n") + STEADY_DAYS), mean)
        write_table(by_day.select("category", "weekday", F.coalesce(index, F.lit(1.0)).alias("index")), sub(folder, "weekdays"))

        ahead = spark.read.parquet(sub(folder, "series")).withColumn("date", F.explode(F.sequence(F.date_add(cutoff, 1), F.date_add(cutoff, days))))
        indices = spark.read.parquet(sub(folder, "weekdays")).withColumnRenamed("category", "of")
        known_index = F.col("category").eqNullSafe(F.col("of")) & (F.weekday("date") == F.col("weekday"))
        forecast = F.col("mean_sales") * F.coalesce("index", F.lit(1.0))
        write_table(ahead.join(indices, known_index, "left").select(*series, "date", forecast.alias("forecast"), "mean_sales"), sub(folder, "forecast"))

        found = spark.read.parquet(sub(folder, "forecast"))
        held_out = rows.where(F.col("date") > cutoff).join(found, [*series, "date"])
        errors = [F.sqrt(F.avg(F.pow(F.col("sales") - F.col(c), 2))).alias(name) for c, name in [("forecast", "rmse"), ("mean_sales", "rmse_of_mean")]]
        write_table(held_out.agg(F.count("*").alias("n"), *errors), sub(folder, "report"))
    return found.select(*series, "date", "forecast")
