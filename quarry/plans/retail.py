"""Retail workload: enriched daily sales, their profiles, tests and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import top_k
from quarry.operators.profile import by_dimensions, describe, measures_long, missing_report
from quarry.sources import retail as src
from quarry.sources.common import spread
from quarry.sources.readers import read_table
from quarry.sources.schemas import SCHEMAS

# The enriched sales rows in SQL, shared by the SQL statements of the retail jobs.
ENRICHED_SALES_CTE = """
WITH valid AS (
  SELECT DISTINCT CAST(strptime(date, '%d-%m-%Y') AS DATE) AS date, product_identifier, department_identifier,
         lower(trim(category_of_product)) AS category_of_product, outlet, state, sales
  FROM retail_sales
  WHERE regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    AND try_strptime(date, '%d-%m-%Y') IS NOT NULL
    AND strftime(try_strptime(date, '%d-%m-%Y'), '%d-%m-%Y') = date
    AND year(try_strptime(date, '%d-%m-%Y')) >= 1
),
day_week AS (
  SELECT CAST(strptime(date, '%d-%m-%Y') AS DATE) AS date, min(week_id) AS week_id
  FROM retail_calendar GROUP BY 1
),
week_price AS (
  SELECT product_identifier, outlet, week_id, min(sell_price) AS sell_price
  FROM weekly_prices WHERE sell_price IS NOT NULL GROUP BY 1, 2, 3
),
enriched AS (
  SELECT v.date, d.week_id, v.product_identifier, v.department_identifier, v.category_of_product, v.outlet,
         v.state, v.sales, p.sell_price, v.sales * p.sell_price AS revenue,
         CASE WHEN v.sales = 0 THEN 1 WHEN v.sales BETWEEN 1 AND 10 THEN 2 WHEN v.sales > 10 THEN 3 END AS sales_band,
         CASE WHEN v.sales > 0 THEN 1 WHEN v.sales <= 0 THEN 0 END AS sold,
         dayname(v.date) AS weekday
  FROM valid v
  LEFT JOIN day_week d ON v.date = d.date
  LEFT JOIN week_price p ON p.product_identifier = v.product_identifier AND p.outlet = v.outlet AND p.week_id = d.week_id
)
"""

SALES_BAND_SUMMARY_SQL = ENRICHED_SALES_CTE + """
SELECT sales_band,
       CASE sales_band WHEN 1 THEN 'zero' WHEN 2 THEN '1 to 10' ELSE 'above 10' END AS band_label,
       count(*) AS n_rows, avg(sales) AS mean_sales, sum(revenue) AS total_revenue
FROM enriched WHERE sales_band IS NOT NULL GROUP BY sales_band
"""


def retail_enrich_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the enrichment job (validate, quarantine, de-duplicate, join week and
    price, write partitioned by week) and return the written enriched table."""
    report = src.run_enrich_job(spark, data_dir, output_dir)
    return spark.read.parquet(f"{report['folder']}/enriched_sales").select(*src.ENRICHED_COLUMNS)


def sales_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean units and total revenue per sales band of the enriched sales."""
    enriched = src.enriched_sales(spark, data_dir)
    return (
        enriched.filter(F.col("sales_band").isNotNull())
        .groupBy("sales_band")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("sales").alias("mean_sales"),
            F.sum("revenue").alias("total_revenue"),
        )
        .select("sales_band", src.band_label(F.col("sales_band")).alias("band_label"), "n_rows", "mean_sales", "total_revenue")
    )


RAW_RETAIL_TABLES = ["retail_sales", "retail_calendar", "weekly_prices"]


def retail_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the three raw retail tables, repeats included."""
    parts = [missing_report(read_table(spark, data_dir, t), t) for t in RAW_RETAIL_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _missing_sql(tables: dict[str, list[str]]) -> str:
    parts = []
    for t, cols in tables.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,"
                f" count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share, count(*) FILTER (WHERE {c} IS NULL) > 0 AS any_null FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


RETAIL_MISSING_REPORT_SQL = _missing_sql({t: [f.name for f in SCHEMAS[t].fields] for t in RAW_RETAIL_TABLES})


def sales_summary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, mean, sd, interpolated quartiles and extremes of sales, price and revenue."""
    e = src.enriched_sales(spark, data_dir)

    def stats(c):
        x = c.cast("double")
        return [
            ("n", F.count(x)), ("n_null", F.count_if(x.isNull())), ("mean", F.avg(x)), ("sd", F.stddev_samp(x)),
            ("min", F.min(x)), ("q1", F.percentile(x, 0.25)), ("median", F.percentile(x, 0.5)),
            ("q3", F.percentile(x, 0.75)), ("max", F.max(x)),
        ]

    return measures_long(e, ["sales", "sell_price", "revenue"], stats).select(
        "measure", F.col("n").cast("bigint"), F.col("n_null").cast("bigint"), "mean", "sd", "min", "q1", "median", "q3", "max"
    )


SALES_SUMMARY_PROFILE_SQL = ENRICHED_SALES_CTE + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, count({m}) AS n, count(*) FILTER (WHERE {m} IS NULL) AS n_null, avg({m}) AS mean,
       stddev_samp({m}) AS sd, CAST(min({m}) AS DOUBLE) AS min, quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median,
       quantile_cont({m}, 0.75) AS q3, CAST(max({m}) AS DOUBLE) AS max FROM enriched"""
    for m in ["sales", "sell_price", "revenue"]
)


def sales_describe_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended profile of daily sales and selling price."""
    return describe(src.enriched_sales(spark, data_dir), ["sales", "sell_price"])


def sales_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance and their ratio for non-negative daily sales."""
    e = src.enriched_sales(spark, data_dir).filter(F.col("sales") >= 0)
    x = F.col("sales").cast("double")
    agg = e.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_samp(x).alias("variance"))
    return agg.select(
        "n", "mean", "variance", F.when(F.col("mean") != 0, F.col("variance") / F.col("mean")).alias("ratio"),
        (F.col("mean") - F.sqrt("variance")).alias("low"), (F.col("mean") + F.sqrt("variance")).alias("high"),
    )


SALES_DISPERSION_SQL = ENRICHED_SALES_CTE + """
SELECT count(sales) AS n, avg(sales) AS mean, var_samp(sales) AS variance,
       CASE WHEN avg(sales) <> 0 THEN var_samp(sales) / avg(sales) END AS ratio,
       avg(sales) - stddev_samp(sales) AS low, avg(sales) + stddev_samp(sales) AS high
FROM enriched WHERE sales >= 0
"""


def sales_histogram(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Right-closed bins of width ten: [0, 10], (10, 20], ...; empty bins included."""
    e = src.enriched_sales(spark, data_dir).filter(F.col("sales") >= 0)
    s = F.col("sales")
    b = F.when(s <= width, F.lit(0)).otherwise(F.ceil(s / width).cast("int") - 1)
    counts = e.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum("n").alias("_total"), F.max("bin").alias("last"))
    bins = totals.select("_total", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin", (F.col("bin") * width).cast("double").alias("bin_low"), (F.col("bin") * width + width).cast("double").alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.coalesce(F.col("n"), F.lit(0)) / (F.col("_total") * width)).alias("density"),
    )


SALES_HISTOGRAM_SQL = ENRICHED_SALES_CTE + """,
b AS (SELECT CASE WHEN sales <= 10 THEN 0 ELSE CAST(ceil(sales / 10) AS INTEGER) - 1 END AS bin FROM enriched WHERE sales >= 0),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
r AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, (SELECT max(bin) + 1 FROM b)))
SELECT r.bin, CAST(r.bin * 10 AS DOUBLE) AS bin_low, CAST(r.bin * 10 + 10 AS DOUBLE) AS bin_high,
       coalesce(c.n, 0) AS n, coalesce(c.n, 0) / ((SELECT count(*) FROM b) * 10.0) AS density
FROM r LEFT JOIN c ON r.bin = c.bin
"""


def sales_box_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count of daily sales per category."""
    e = src.enriched_sales(spark, data_dir).filter(F.col("sales").isNotNull())
    vc = e.groupBy("category_of_product", "sales").agg(F.count(F.lit(1)).alias("c"))
    q = vc.groupBy("category_of_product").agg(
        F.sum("c").alias("n"), F.percentile("sales", 0.25, F.col("c")).alias("q1"),
        F.percentile("sales", 0.5, F.col("c")).alias("median"), F.percentile("sales", 0.75, F.col("c")).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    j = vc.join(q, "category_of_product")
    return j.groupBy("category_of_product", "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("sales") >= lo, F.col("sales"))).cast("double").alias("lower_whisker"),
        F.max(F.when(F.col("sales") <= hi, F.col("sales"))).cast("double").alias("upper_whisker"),
        F.sum(F.when((F.col("sales") < lo) | (F.col("sales") > hi), F.col("c")).otherwise(0)).cast("bigint").alias("n_outliers"),
    ).select("category_of_product", F.col("n").cast("bigint"), "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers")


SALES_BOX_STATS_BY_CATEGORY_SQL = ENRICHED_SALES_CTE + """,
q AS (
  SELECT category_of_product, count(*) AS n, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.5) AS median,
         quantile_cont(sales, 0.75) AS q3
  FROM enriched WHERE sales IS NOT NULL GROUP BY 1
)
SELECT q.category_of_product, q.n, q1, median, q3, q3 - q1 AS iqr,
       CAST(min(sales) FILTER (WHERE sales >= q1 - 1.5 * (q3 - q1)) AS DOUBLE) AS lower_whisker,
       CAST(max(sales) FILTER (WHERE sales <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (WHERE sales < q1 - 1.5 * (q3 - q1) OR sales > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM enriched e JOIN q ON e.category_of_product = q.category_of_product
WHERE sales IS NOT NULL GROUP BY ALL
"""


def sales_two_way_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and largest daily sales for category x state and outlet x department."""
    e = src.enriched_sales(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.sum("sales").cast("bigint").alias("total_sales"), F.max("sales").alias("max_sales")]
    a = e.groupBy(F.col("category_of_product").alias("row_value"), F.col("state").alias("col_value")).agg(*aggs)
    b = e.groupBy(F.col("outlet").cast("string").alias("row_value"), F.col("department_identifier").cast("string").alias("col_value")).agg(*aggs)
    return a.select(F.lit("category_state").alias("view"), "*").unionByName(b.select(F.lit("outlet_department").alias("view"), "*"))


SALES_TWO_WAY_TABLES_SQL = ENRICHED_SALES_CTE + """
SELECT 'category_state' AS view, category_of_product AS row_value, state AS col_value, count(*) AS n_rows,
       CAST(sum(sales) AS BIGINT) AS total_sales, max(sales) AS max_sales FROM enriched GROUP BY 2, 3
UNION ALL
SELECT 'outlet_department', CAST(outlet AS VARCHAR), CAST(department_identifier AS VARCHAR), count(*),
       CAST(sum(sales) AS BIGINT), max(sales) FROM enriched GROUP BY 2, 3
"""


def sales_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, min and max of daily sales per weekday and per date."""
    e = src.enriched_sales(spark, data_dir).withColumn("_date", F.date_format("date", "yyyy-MM-dd"))
    g = by_dimensions(e, ["weekday", "_date"], [
        F.count(F.lit(1)).alias("n_rows"), F.sum("sales").cast("bigint").alias("total_sales"), F.avg("sales").alias("mean_sales"),
        F.min("sales").alias("min_sales"), F.max("sales").alias("max_sales"),
    ])
    return g.select(
        F.when(F.col("dimension") == "_date", F.lit("date")).otherwise(F.col("dimension")).alias("grain"),
        F.col("level").alias("period"), "n_rows", "total_sales", "mean_sales", "min_sales", "max_sales",
    )


SALES_WEEKDAY_PROFILE_SQL = ENRICHED_SALES_CTE + """
SELECT 'weekday' AS grain, weekday AS period, count(*) AS n_rows, CAST(sum(sales) AS BIGINT) AS total_sales,
       avg(sales) AS mean_sales, min(sales) AS min_sales, max(sales) AS max_sales FROM enriched GROUP BY 2
UNION ALL
SELECT 'date', strftime(date, '%Y-%m-%d'), count(*), CAST(sum(sales) AS BIGINT), avg(sales), min(sales), max(sales)
FROM enriched GROUP BY 2
"""


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five products with the largest total revenue in each outlet (ties: smaller id)."""
    e = src.enriched_sales(spark, data_dir).filter(F.col("revenue").isNotNull())
    per = e.groupBy("outlet", "product_identifier").agg(F.sum("revenue").alias("total_revenue"))
    ranked = top_k(per, ["outlet"], [F.col("total_revenue").desc(), F.col("product_identifier").asc()], k)
    return ranked.select("outlet", F.col("rank").cast("int"), "product_identifier", "total_revenue")


TOP_PRODUCTS_BY_REVENUE_SQL = ENRICHED_SALES_CTE + """,
p AS (SELECT outlet, product_identifier, sum(revenue) AS total_revenue FROM enriched WHERE revenue IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY outlet ORDER BY total_revenue DESC, product_identifier) AS rank FROM p)
SELECT outlet, CAST(rank AS INTEGER) AS rank, product_identifier, total_revenue FROM r WHERE rank <= 5
"""


def sales_state_geo_totals(spark: SparkSession, data_dir: str, places: DataFrame | None = None) -> DataFrame:
    """Rows, total and largest daily sales per state, with caller-given coordinates.

    Sales are aggregated to one row per state before the coordinate join.
    """
    e = src.enriched_sales(spark, data_dir)
    per = e.groupBy("state").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("sales").cast("bigint").alias("total_sales"), F.max("sales").alias("max_sales"))
    places = places if places is not None else spark.createDataFrame([], "state string, longitude double, latitude double")
    coords = places.groupBy("state").agg(F.first("longitude").alias("longitude"), F.first("latitude").alias("latitude"))
    return per.join(coords, "state", "left").select("state", "longitude", "latitude", "n_rows", "total_sales", "max_sales")


SALES_STATE_GEO_TOTALS_SQL = ENRICHED_SALES_CTE + """
SELECT state, CAST(NULL AS DOUBLE) AS longitude, CAST(NULL AS DOUBLE) AS latitude, count(*) AS n_rows,
       CAST(sum(sales) AS BIGINT) AS total_sales, max(sales) AS max_sales FROM enriched GROUP BY state
"""


def retail_approx_outlet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products and sales quantiles per outlet over the raw rows.

    Sketch-based aggregates keep constant memory per group, for tables too
    large for exact distinct counts or exact quantiles.
    """
    s = read_table(spark, data_dir, "retail_sales")
    q = F.percentile_approx("sales", [0.5, 0.9], 10000)
    return s.groupBy("outlet").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("product_identifier", 0.01).alias("approx_products"), q.alias("_q")
    ).select("outlet", "n_rows", "approx_products", F.col("_q")[0].cast("int").alias("approx_median"), F.col("_q")[1].cast("int").alias("approx_p90"))


STRUCTURE_TABLES = [
    "retail_sales", "weekly_prices", "retail_calendar", "flight_fares", "loan_applications", "shoppers",
    "members", "hospitals", "staff", "attendance", "income", "expenses",
]


def table_structure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column names, types and non-null counts of every input table."""
    parts = []
    for t in STRUCTURE_TABLES:
        df = read_table(spark, data_dir, t)
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(df.schema.fields)])
        rows = F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_c{i}").cast("bigint").alias("n_non_null"))
            for i, f in enumerate(df.schema.fields)
        ]))
        parts.append(agg.select(F.lit(t).alias("table_name"), F.col("_rows").cast("bigint").alias("n_rows"), rows).select(
            "table_name", "position", "column_name", "data_type", "n_rows", "n_non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _structure_sql() -> str:
    parts = []
    for t in STRUCTURE_TABLES:
        for i, f in enumerate(SCHEMAS[t].fields):
            parts.append(
                f"SELECT '{t}' AS table_name, {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type,"
                f" count(*) AS n_rows, count({f.name}) AS n_non_null FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_STRUCTURE_REPORT_SQL = _structure_sql()


def suspected_stockouts(spark: SparkSession, data_dir: str, alpha: float = 0.001) -> DataFrame:
    """Spells of days without a sale that are too long for a product's usual demand at an outlet.

    With z the share of a product's days without a sale, a spell of n days has
    the chance z ^ n; spells below ``alpha`` are listed. Days without data
    neither break nor lengthen a spell. A product at an outlet has one row per
    day at most, so each such series fits into one task.
    """
    series = ["product_identifier", "outlet"]
    sales = src.enriched_sales(spark, data_dir).where("sales >= 0").select(*series, "date", "sales")
    # Days, windows and spells all keep to the partitions of this one shuffle.
    by_series = spread(sales, read_table(spark, data_dir, "retail_sales").count(), *series)
    days = by_series.groupBy(*series, "date").agg(F.sum("sales").alias("units"))
    whole, so_far = Window.partitionBy(*series), Window.partitionBy(*series).orderBy("date")
    marked = days.select(
        *series, "date", "units", F.avg(F.when(F.col("units") == 0, 1.0).otherwise(0.0)).over(whole).alias("z"),
        F.max("date").over(whole).alias("last"), F.count_if(F.col("units") > 0).over(so_far).alias("spell"))
    spells = marked.where("units = 0").groupBy(*series, "spell", "z", "last").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_days"))
    found = spells.withColumn("chance", F.pow("z", "n_days")).where(F.col("chance") < alpha)
    return found.select(*series, "first_date", "last_date", "n_days", "chance", (F.col("last_date") == F.col("last")).alias("still_open"))


SUSPECTED_STOCKOUTS_SQL = ENRICHED_SALES_CTE + """
, d AS (SELECT product_identifier, outlet, date, sum(sales) AS units FROM enriched WHERE sales >= 0 GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY product_identifier, outlet, units = 0 ORDER BY date) AS spell FROM d WINDOW w AS (PARTITION BY product_identifier, outlet ORDER BY date)),
s AS (SELECT product_identifier, outlet, count(*) FILTER (WHERE units = 0) / count(*) AS z, max(date) AS last FROM d GROUP BY 1, 2)
SELECT product_identifier, outlet, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days, power(z, count(*)) AS chance, max(date) = last AS still_open
FROM r JOIN s USING (product_identifier, outlet) WHERE units = 0 GROUP BY product_identifier, outlet, spell, z, last HAVING power(z, count(*)) < 0.001
"""
