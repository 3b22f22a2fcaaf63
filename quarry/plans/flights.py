"""Flight fares workload: ingest, profiles, tests, fare models, classifiers, clusters."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.exprs import ratio
from quarry.operators import stattests
from quarry.operators.evaluation import regression_metrics
from quarry.operators.linear import ols
from quarry.operators.profile import by_dimensions
from quarry.operators.significance import significance_tree
from quarry.session import job_folder
from quarry.sources import ingest
from quarry.sources.common import persisted, sub, write_table

CLEAN_FARES_CTE = """
WITH t AS (
  SELECT fare_id, date, NULLIF(trim(airline), '') AS airline, NULLIF(trim(flight), '') AS flight,
         NULLIF(trim(source_city), '') AS source_city, NULLIF(trim(departure_time), '') AS departure_time,
         NULLIF(trim(stops), '') AS stops, NULLIF(trim(arrival_time), '') AS arrival_time,
         NULLIF(trim(destination_city), '') AS destination_city, NULLIF(trim(class), '') AS class,
         CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration, days_left,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM flight_fares
),
d AS (SELECT DISTINCT * FROM t),
fares AS (
  SELECT * FROM d
  WHERE price >= 0 AND duration >= 0 AND days_left BETWEEN 1 AND 49 AND stops IN ('zero', 'one', 'two_or_more')
)
"""


def fares(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The clean fares of a folder of tables. A table of clean fares is taken as it is,
    so that the parts of a study can share one."""
    return source if isinstance(source, DataFrame) else ingest.clean_fares(spark, source)


def flight_fares_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load, clean, de-duplicate and validate the fare export; write and return the clean table."""
    report = ingest.run_fares_job(spark, data_dir, output_dir)
    return spark.read.parquet(sub(report["folder"], "fares"))


FLIGHT_FARES_INGEST_SQL = CLEAN_FARES_CTE + "SELECT * FROM fares"


def fare_stats_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, extremes and sample sd of price per airline and over all fares."""
    f = fares(spark, data_dir)
    p = F.col("price")
    g = f.rollup("airline").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean"),
        F.percentile(p, 0.5).alias("median"), F.min(p).alias("min"), F.max(p).alias("max"), F.stddev_samp(p).alias("sd"),
    )
    return g.select(
        F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("airline")).alias("airline"),
        "n", "mean", "median", "min", "max", "sd",
    )


FARE_STATS_BY_AIRLINE_SQL = CLEAN_FARES_CTE + """
SELECT airline, count(*) AS n, avg(price) AS mean, quantile_cont(price, 0.5) AS median, min(price) AS min,
       max(price) AS max, stddev_samp(price) AS sd FROM fares GROUP BY airline
UNION ALL
SELECT 'ALL', count(*), avg(price), quantile_cont(price, 0.5), min(price), max(price), stddev_samp(price) FROM fares
"""


def fare_mean_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and count per level of five dimensions, ranked within each dimension."""
    f = fares(spark, data_dir)
    dims = ["airline", "departure_time", "arrival_time", "stops", "class"]
    g = by_dimensions(f, dims, [F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price")])
    # The aggregated table has one row per level: ranking it is a small window.
    w = Window.partitionBy("dimension").orderBy(F.col("mean_price").desc(), F.col("level").asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


FARE_MEAN_BY_GROUP_SQL = CLEAN_FARES_CTE + """,
g AS (
  SELECT 'airline' AS dimension, airline AS level, count(*) AS n, avg(price) AS mean_price FROM fares GROUP BY 2
  UNION ALL SELECT 'departure_time', departure_time, count(*), avg(price) FROM fares GROUP BY 2
  UNION ALL SELECT 'arrival_time', arrival_time, count(*), avg(price) FROM fares GROUP BY 2
  UNION ALL SELECT 'stops', stops, count(*), avg(price) FROM fares GROUP BY 2
  UNION ALL SELECT 'class', class, count(*), avg(price) FROM fares GROUP BY 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY mean_price DESC, level) AS INTEGER) AS rank FROM g
"""


def flight_share_by_city_and_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of all fares per airline, source city and destination city."""
    f = fares(spark, data_dir)
    g = by_dimensions(f, ["airline", "source_city", "destination_city"], [F.count(F.lit(1)).alias("n")])
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return g.select("dimension", "level", "n", F.round(F.lit(100.0) * F.col("n") / total, 2).alias("percent"))


FLIGHT_SHARE_BY_CITY_AND_AIRLINE_SQL = CLEAN_FARES_CTE + """,
g AS (
  SELECT 'airline' AS dimension, airline AS level, count(*) AS n FROM fares GROUP BY 2
  UNION ALL SELECT 'source_city', source_city, count(*) FROM fares GROUP BY 2
  UNION ALL SELECT 'destination_city', destination_city, count(*) FROM fares GROUP BY 2
)
SELECT dimension, level, n, round(100.0 * n / (SELECT count(*) FROM fares), 2) AS percent FROM g
"""


def duration_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total flight hours per departure and arrival slot and per airline, and hours per flight."""
    f = fares(spark, data_dir)
    g = by_dimensions(f, ["departure_time", "arrival_time", "airline"], [F.count(F.lit(1)).alias("n"), F.sum("duration").alias("total_duration")])
    return g.select("dimension", "level", "n", "total_duration", F.round(F.col("total_duration") / F.col("n"), 2).alias("duration_per_flight"))


DURATION_PER_FLIGHT_SQL = CLEAN_FARES_CTE + """,
g AS (
  SELECT 'departure_time' AS dimension, departure_time AS level, count(*) AS n, sum(duration) AS total_duration FROM fares GROUP BY 2
  UNION ALL SELECT 'arrival_time', arrival_time, count(*), sum(duration) FROM fares GROUP BY 2
  UNION ALL SELECT 'airline', airline, count(*), sum(duration) FROM fares GROUP BY 2
)
SELECT dimension, level, n, total_duration, round(total_duration / n, 2) AS duration_per_flight FROM g
"""


def fare_histogram_by_days_left(spark: SparkSession, data_dir: str, width: float = 1000.0) -> DataFrame:
    """Price histogram per days-left value on shared left-closed bins."""
    f = fares(spark, data_dir)
    binned = f.select("days_left", (F.floor(F.col("price") / width) * width).cast("double").alias("bin_low"))
    g = binned.groupBy("days_left", "bin_low").agg(F.count(F.lit(1)).alias("n"))
    return g.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("days_left")))


FARE_HISTOGRAM_BY_DAYS_LEFT_SQL = CLEAN_FARES_CTE + """,
g AS (SELECT days_left, CAST(floor(price / 1000) * 1000 AS DOUBLE) AS bin_low, count(*) AS n FROM fares GROUP BY 1, 2)
SELECT days_left, bin_low, n, n / sum(n) OVER (PARTITION BY days_left) AS share FROM g
"""


def fare_trend_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of price on days left per class, with R2 and slope standard error."""
    f = fares(spark, data_dir)
    y, x = F.col("price"), F.col("days_left").cast("double")
    g = f.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
    )
    ok = F.col("sxx") > 0
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    sse = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    return g.select(
        "class", "n", slope.alias("slope"), F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.lit(1.0) - sse / F.col("syy")).alias("r2"),
        F.when(ok & (F.col("n") > 2), F.sqrt(F.greatest(sse, F.lit(0.0)) / (F.col("n") - 2) / F.col("sxx"))).alias("slope_se"),
    )


FARE_TREND_BY_CLASS_SQL = CLEAN_FARES_CTE + """
SELECT class, count(*) AS n,
       CASE WHEN regr_sxx(price, days_left) > 0 THEN regr_slope(price, days_left) END AS slope,
       CASE WHEN regr_sxx(price, days_left) > 0 THEN regr_intercept(price, days_left) END AS intercept,
       CASE WHEN regr_sxx(price, days_left) > 0 AND regr_syy(price, days_left) > 0 THEN
         1 - (regr_syy(price, days_left) - regr_sxy(price, days_left) ^ 2 / regr_sxx(price, days_left)) / regr_syy(price, days_left) END AS r2,
       CASE WHEN regr_sxx(price, days_left) > 0 AND count(*) > 2 THEN
         sqrt(greatest(regr_syy(price, days_left) - regr_sxy(price, days_left) ^ 2 / regr_sxx(price, days_left), 0)
              / (count(*) - 2) / regr_sxx(price, days_left)) END AS slope_se
FROM fares GROUP BY class
"""


def fare_one_sample_t_test(spark: SparkSession, data_dir: str, mu: float = 4854.0) -> DataFrame:
    """Two-sided one-sample t test of the mean fare against mu."""
    return stattests.one_sample_t(fares(spark, data_dir), "price", mu)


BEFORE_SUNSET = ["Early_Morning", "Morning", "Afternoon"]
AFTER_SUNSET = ["Evening", "Night", "Late_Night"]


def fare_welch_slot_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch tests that fares before sunset are lower than after, by departure and arrival slot."""
    f = fares(spark, data_dir)
    parts = []
    for slot in ["departure_time", "arrival_time"]:
        agg = f.agg(*stattests.welch_moments(F.col("price"), F.col(slot).isin(*BEFORE_SUNSET), F.col(slot).isin(*AFTER_SUNSET)))
        parts.append(agg.select(F.lit(slot).alias("slot_column"), "*"))
    both = parts[0].unionByName(parts[1])
    return both.select("slot_column", "n_a", "n_b", "mean_a", "mean_b", *stattests.welch_columns("less"))


def fare_anova_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of price by airline."""
    return stattests.one_way_anova(fares(spark, data_dir), "price", "airline")


def fare_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of duration, days left and price with pairwise counts."""
    return stattests.correlation_matrix(fares(spark, data_dir), ["duration", "days_left", "price"])


def _corr_sql(cte: str, table: str, cols: list[str], min_n: int = 2) -> str:
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                r = f"CASE WHEN regr_count({a}, {b}) >= {min_n} AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN regr_count({a}, {b}) >= {min_n} AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN"
                     f" regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")
            parts.append(f"SELECT '{a}' AS row_var, '{b}' AS col_var, regr_count({a}, {b}) AS n, {r} AS r FROM {table}")
    return cte + "\nUNION ALL\n".join(parts)


FARE_CORRELATION_MATRIX_SQL = _corr_sql(CLEAN_FARES_CTE, "fares", ["duration", "days_left", "price"])

DEFAULT_BUDGETS = [(4500.0, 2.0), (5000.0, 2.5), (6000.0, 10.0), (8000.0, 20.0), (12000.0, 12.0)]


def fare_budget_days(spark: SparkSession, data_dir: str, budgets: DataFrame | None = None) -> DataFrame:
    """Fit price on duration and days left; for each (budget, duration) the days ahead to book."""
    fit = ols(fares(spark, data_dir), "price", ["duration", "days_left"])
    b0, b1, b2 = (float(v) for v in fit.beta)
    params = budgets if budgets is not None else spark.createDataFrame(DEFAULT_BUDGETS, "budget double, duration double")
    base = F.lit(b0) + F.lit(b1) * F.col("duration")
    return params.select(
        "budget", "duration", F.lit(b0).alias("b0"), F.lit(b1).alias("b_duration"), F.lit(b2).alias("b_days_left"),
        (base + F.lit(30.0 * b2)).alias("predicted_at_30"),
        (F.round((base - F.col("budget")) / F.lit(-b2), 2) if b2 != 0 else F.lit(None).cast("double")).alias("days_left_needed"),
    )


def fare_ols_with_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price on duration, days left and stop dummies, with tests and fit statistics."""
    f = fares(spark, data_dir).select(
        "price", "duration", F.col("days_left").cast("double").alias("days_left"),
        F.when(F.col("stops") == "zero", 1.0).otherwise(0.0).alias("stop_zero"),
        F.when(F.col("stops") == "one", 1.0).otherwise(0.0).alias("stop_one"),
    )
    fit = ols(f, "price", ["duration", "days_left", "stop_zero", "stop_one"])
    extra = (fit.n, fit.r2, fit.adj_r2, fit.f_statistic(), math.sqrt(fit.sigma2))
    rows = [r + extra for r in fit.coefficient_rows()]
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t_value double, p_value double, n bigint,"
              " r2 double, adj_r2 double, f_statistic double, sigma double",
    )


def airline_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant analysis of airline from price, duration and days left.

    Class means and the pooled within-class covariance come from one grouped
    aggregate; each fare is then scored with linear expressions per class.
    """
    f = fares(spark, data_dir)
    xs = ["price", "duration", "days_left"]
    cols = [F.col(c).cast("double") for c in xs]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}{j}") for i in range(3) for j in range(i, 3)]
    stats = sorted(f.groupBy("airline").agg(*aggs).collect(), key=lambda r: r["airline"])
    n = sum(r["n"] for r in stats)
    k = len(stats)
    pooled = np.zeros((3, 3))
    for r in stats:
        for i in range(3):
            for j in range(i, 3):
                pooled[i, j] += r["n"] * r[f"c{i}{j}"]
    pooled = (pooled + np.triu(pooled, 1).T) / (n - k)
    inv = np.linalg.inv(pooled)
    scores = []
    for r in stats:
        m = np.array([r["m0"], r["m1"], r["m2"]])
        w = inv @ m
        c0 = -0.5 * m @ w + math.log(r["n"] / n)
        scores.append((r["airline"], F.lit(float(c0)) + sum(F.lit(float(w[i])) * cols[i] for i in range(3))))
    names = [a for a, _ in scores]
    scored = f.select("fare_id", "airline", F.array(*[s for _, s in scores]).alias("_d"))
    best = F.array_max("_d")
    pos = F.array_position("_d", best)
    denom = F.aggregate("_d", F.lit(0.0), lambda acc, d: acc + F.exp(d - best))
    label = F.element_at(F.array(*[F.lit(a) for a in names]), pos.cast("int"))
    return scored.select("fare_id", "airline", label.alias("predicted_airline"), (F.lit(1.0) / denom).alias("posterior"))


DEFAULT_CASES = [(1, 5000.0, 2.5, 10), (2, 15000.0, 12.0, 3), (3, 50000.0, 8.0, 30), (4, 3000.0, 1.5, 45)]


def city_tree_classifiers(spark: SparkSession, data_dir: str, cases: DataFrame | None = None) -> DataFrame:
    """Gini classification trees of source and destination city from price, duration and
    days left; class probabilities for given cases (case_id, price, duration, days_left)."""
    f = fares(spark, data_dir)
    cases = cases if cases is not None else spark.createDataFrame(DEFAULT_CASES, "case_id int, price double, duration double, days_left int")
    assembler = VectorAssembler(inputCols=["price", "duration", "days_left"], outputCol="features")
    parts = []
    for target in ["source_city", "destination_city"]:
        indexer = StringIndexer(inputCol=target, outputCol="label", stringOrderType="alphabetAsc").fit(f)
        train = assembler.transform(indexer.transform(f))
        model = DecisionTreeClassifier(impurity="gini", maxDepth=5, seed=7).fit(train)
        scored = model.transform(assembler.transform(cases))
        labels = indexer.labels
        exploded = scored.select("case_id", F.posexplode(vector_to_array("probability")).alias("k", "probability"))
        lab = F.element_at(F.array(*[F.lit(x) for x in labels]), (F.col("k") + 1).cast("int"))
        parts.append(exploded.select(F.lit(target).alias("target"), "case_id", lab.alias("city"), "probability"))
    return parts[0].unionByName(parts[1])


def days_left_significance_tree(spark: SparkSession, data_dir: str, alpha: float = 0.05, min_split: int = 20, min_bucket: int = 7, max_depth: int = 6) -> DataFrame:
    """Conditional-inference tree of price on days left: split while the association is significant."""
    tree = significance_tree(fares(spark, data_dir), "days_left", "price", alpha, min_split, min_bucket, max_depth)
    return tree.select(
        F.col("node").cast("int"), "depth", F.col("low").cast("int").alias("days_left_low"), F.col("high").cast("int").alias("days_left_high"),
        "n", F.col("mean").alias("mean_price"), "statistic", "p_value", F.col("split_at").cast("int").alias("split_at"), "is_leaf")


def fare_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 11) -> DataFrame:
    """Three k-means clusters of (duration, days_left, price), numbered by centre price.

    MLlib's k-means finds the clusters; Lloyd steps run as Spark aggregates
    afterwards until no centre moves, so that each reported centre is the mean
    of the points nearest to it.
    """
    names = ["duration", "days_left", "price"]
    points = fares(spark, data_dir).dropna(subset=["duration", "price"]).select(*[F.col(c).cast("double").alias(c) for c in names])

    def distances(centers):
        return F.array(*[sum(((F.col(c) - v) * (F.col(c) - v) for c, v in zip(names, center)), F.lit(0.0)) for center in centers])

    def nearest(centers):
        d = distances(centers)
        return F.array_position(d, F.array_min(d)).cast("int")

    with persisted(points) as pts:
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(pts)
        centers = [[float(v) for v in c] for c in KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vectors).clusterCenters()]
        # Every step lowers the squared distances until no point changes its cluster, so the loop ends.
        # Means of the same points may differ in their last bits from one run to the next.
        moved = True
        while moved:
            means = {r["c"]: [r[n] for n in names] for r in pts.groupBy(nearest(centers).alias("c")).agg(*[F.avg(n).alias(n) for n in names]).collect()}
            found = [means.get(i + 1, c) for i, c in enumerate(centers)]
            moved = any(not math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for x, y in zip(found, centers) for a, b in zip(x, y))
            centers = found
        centers.sort(key=lambda c: c[2])
        sizes = pts.groupBy(nearest(centers).alias("cluster")).agg(F.count("*").alias("n"), F.sum(F.array_min(distances(centers))).alias("within_ss")).collect()
    rows = [(r["cluster"], r["n"], *centers[r["cluster"] - 1], r["within_ss"]) for r in sizes]
    return spark.createDataFrame(rows, "cluster int, n bigint, center_duration double, center_days_left double, center_price double, within_ss double")


FARE_TEXTS = ["airline", "source_city", "departure_time", "stops", "arrival_time", "destination_city", "class"]


def fare_price_predictor(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A predicted price for every fare, from boosted trees on route, times, stops, class, duration and days left.

    Learns from fares whose id is not a multiple of five. Writes the fitted
    ``model`` with its feature handling, the ``scores`` and a ``report`` of R2
    and error on the other fares. Texts that were not learned get a level of their own.
    """
    folder = job_folder(spark, "fare_price_predictor", output_dir)
    learned = F.pmod("fare_id", F.lit(5)) != 0
    with persisted(fares(spark, data_dir).select("fare_id", "price", "duration", "days_left", *FARE_TEXTS)) as rows:
        train = rows.where(learned)
        levels = train.agg(*[F.count_distinct(c) for c in FARE_TEXTS]).collect()[0]
        indexer = StringIndexer(inputCols=FARE_TEXTS, outputCols=[f"{c}_level" for c in FARE_TEXTS], handleInvalid="keep", stringOrderType="alphabetAsc")
        vector = VectorAssembler(inputCols=["duration", "days_left", *indexer.getOutputCols()], outputCol="features")
        trees = GBTRegressor(labelCol="price", maxIter=30, maxDepth=5, stepSize=0.2, maxBins=max(64, max(levels) + 1), seed=5)
        model = Pipeline(stages=[indexer, vector, trees]).fit(train)
        model.write().overwrite().save(sub(folder, "model"))
        write_table(model.transform(rows).select("fare_id", "price", F.col("prediction").alias("predicted_price")), sub(folder, "scores"))
    scores = spark.read.parquet(sub(folder, "scores"))
    write_table(regression_metrics(scores.where(~learned), "price", "predicted_price"), sub(folder, "report"))
    return scores.select("fare_id", "predicted_price")


def hub_traffic(spark: SparkSession, data_dir: str, places: DataFrame | None = None) -> DataFrame:
    """Departures and arrivals per city derived from the fares, with caller-given coordinates.

    Endpoints are unpivoted and counted with a map-side combine; the small
    per-city result is then joined to the coordinates.
    """
    f = fares(spark, data_dir)
    ends = f.select(F.explode(F.array(
        F.struct(F.col("source_city").alias("city"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("destination_city").alias("city"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("e")).select("e.*")
    per_city = ends.groupBy("city").agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    total = f.agg(F.count(F.lit(1)).alias("total"))
    places = places if places is not None else spark.createDataFrame([], "city string, latitude double, longitude double")
    coords = places.groupBy("city").agg(F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"))
    return (
        per_city.join(F.broadcast(total), how="cross")
        .join(coords, "city", "left")
        .select("city", "departures", "arrivals", (F.col("departures") / F.col("total")).alias("share_departures"), "latitude", "longitude")
    )


HUB_TRAFFIC_SQL = CLEAN_FARES_CTE + """,
ends AS (SELECT source_city AS city, 1 AS dep, 0 AS arr FROM fares UNION ALL SELECT destination_city, 0, 1 FROM fares)
SELECT city, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       sum(dep) / (SELECT count(*) FROM fares) AS share_departures,
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM ends GROUP BY city
"""

STUDY_PARTS = {
    "fare_stats_by_airline": fare_stats_by_airline,
    "fare_mean_by_group": fare_mean_by_group,
    "flight_share_by_city_and_airline": flight_share_by_city_and_airline,
    "duration_per_flight": duration_per_flight,
    "fare_histogram_by_days_left": fare_histogram_by_days_left,
    "fare_trend_by_class": fare_trend_by_class,
    "fare_one_sample_t_test": fare_one_sample_t_test,
    "fare_welch_slot_tests": fare_welch_slot_tests,
    "fare_anova_by_airline": fare_anova_by_airline,
    "fare_correlation_matrix": fare_correlation_matrix,
    "fare_budget_days": fare_budget_days,
    "fare_ols_with_stops": fare_ols_with_stops,
    "airline_discriminant": airline_discriminant,
    "city_tree_classifiers": city_tree_classifiers,
    "days_left_significance_tree": days_left_significance_tree,
    "fare_kmeans_clusters": fare_kmeans_clusters,
    "hub_traffic": hub_traffic,
}


def flight_fare_study(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole flight study: ingest, then every profile, test, model, classifier and
    cluster table written under one folder; returns each table's name and size."""
    folder = job_folder(spark, "flight_fare_study", output_dir)
    report = ingest.run_fares_job(spark, data_dir, sub(folder, "ingest"))
    rows = [("clean_fares", report["rows_written"])]
    clean = spark.read.parquet(sub(report["folder"], "fares"))
    for name, fn in STUDY_PARTS.items():
        write_table(fn(spark, clean), sub(folder, name))
        rows.append((name, spark.read.parquet(sub(folder, name)).count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")
