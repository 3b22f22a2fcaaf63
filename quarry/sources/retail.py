"""Retail ingest: validate raw daily sales and enrich them with week and price.

The enriched table is the input of every retail profile, test and model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import job_folder
from quarry.sources.common import bounded_broadcast, spread, sub, write_table
from quarry.sources.readers import read_table

DAY_FORMAT = "dd-MM-yyyy"
DAY_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"

ENRICHED_COLUMNS = [
    "date", "week_id", "product_identifier", "department_identifier", "category_of_product", "outlet",
    "state", "sales", "sell_price", "revenue", "sales_band", "sold", "weekday",
]


def parse_day(text: Column) -> Column:
    """A real calendar day written exactly as dd-MM-yyyy, else null.

    Spark's parser is strict: impossible days and one-digit fields fail.
    """
    day = F.try_to_date(text, DAY_FORMAT)
    return F.when(text.rlike(DAY_SHAPE) & (F.year(day) >= 1), day)


def sales_band(sales: Column) -> Column:
    """1 for no sale, 2 for 1 to 10 units (10 included), 3 above 10; null for null or negative."""
    return (
        F.when(sales == 0, F.lit(1))
        .when((sales >= 1) & (sales <= 10), F.lit(2))
        .when(sales > 10, F.lit(3))
    )


BAND_LABELS = {1: "zero", 2: "1 to 10", 3: "above 10"}


def band_label(band: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k in sorted(BAND_LABELS, reverse=True):
        expr = F.when(band == k, F.lit(BAND_LABELS[k])).otherwise(expr)
    return expr


@dataclass
class EnrichedSales:
    enriched: DataFrame
    quarantine: DataFrame


PRICE_KEY = ["product_identifier", "outlet", "week_id"]


def with_week_price(sales: DataFrame, prices: DataFrame, n_rows: int) -> DataFrame:
    """Add the selling price of the week to sales that ``spread`` has dealt by ``PRICE_KEY`` for ``n_rows`` rows."""
    # Dealt like the sales, or the join would shuffle one side again or broadcast it.
    week_price = (
        spread(prices.filter(F.col("sell_price").isNotNull()), n_rows, *PRICE_KEY)
        .groupBy(*PRICE_KEY)
        .agg(F.min("sell_price").alias("sell_price"))
    )
    return sales.join(week_price, PRICE_KEY, "left")


def enrich(sales: DataFrame, calendar: DataFrame, prices: DataFrame) -> EnrichedSales:
    """Plan the enriched sales table and the quarantine of rows with a bad date.

    The calendar is a day-to-week map (one row per day), so it is broadcast
    after a size check. Sales are hash-partitioned once on the price key
    (product, outlet, week), into partitions of bounded row count; the
    de-duplication and the price join both reuse that partitioning, so the fact
    table is shuffled a single time.
    """
    normalised = sales.withColumn("category_of_product", F.lower(F.trim("category_of_product"))).withColumn(
        "_day", parse_day(F.col("date"))
    )
    quarantine = normalised.filter(F.col("_day").isNull()).drop("_day").withColumn(
        "reason", F.lit("unparsable_date")
    )
    day_week = (
        calendar.select(parse_day(F.col("date")).alias("date"), "week_id")
        .filter(F.col("date").isNotNull())
        .dropDuplicates(["date"])
    )
    valid = normalised.filter(F.col("_day").isNotNull()).select(
        F.col("_day").alias("date"), "product_identifier", "department_identifier", "category_of_product",
        "outlet", "state", "sales",
    )
    keyed = valid.join(bounded_broadcast(day_week), "date", "left")
    n_rows = sales.count()
    joined = with_week_price(spread(keyed, n_rows, *PRICE_KEY).dropDuplicates(), prices, n_rows)
    enriched = joined.select(
        "date", "week_id", "product_identifier", "department_identifier", "category_of_product", "outlet",
        "state", "sales", "sell_price",
        (F.col("sales") * F.col("sell_price")).alias("revenue"),
        sales_band(F.col("sales")).alias("sales_band"),
        F.when(F.col("sales") > 0, F.lit(1)).when(F.col("sales") <= 0, F.lit(0)).alias("sold"),
        F.date_format("date", "EEEE").alias("weekday"),
    )
    return EnrichedSales(enriched, quarantine)


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy enriched sales from the three raw retail tables."""
    return enrich(
        read_table(spark, data_dir, "retail_sales"),
        read_table(spark, data_dir, "retail_calendar"),
        read_table(spark, data_dir, "weekly_prices"),
    ).enriched


def run_enrich_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> dict:
    """Read, validate, enrich and write: the enriched table partitioned by week,
    the quarantine with its reason, and a report of row counts."""
    folder = job_folder(spark, "retail_enrich", output_dir)
    sales = read_table(spark, data_dir, "retail_sales")
    plan = enrich(sales, read_table(spark, data_dir, "retail_calendar"), read_table(spark, data_dir, "weekly_prices"))
    # Whole weeks per task, large ones split: few files, and little to sort by week in each task.
    write_table(plan.enriched.hint("rebalance", "week_id"), sub(folder, "enriched_sales"), partition_by=["week_id"])
    write_table(plan.quarantine, sub(folder, "quarantine"))
    n_read = sales.count()
    n_quarantined = spark.read.parquet(sub(folder, "quarantine")).count()
    n_kept = spark.read.parquet(sub(folder, "enriched_sales")).count()
    report = {
        "rows_read": n_read,
        "rows_kept": n_kept,
        "rows_merged_as_repeats": n_read - n_quarantined - n_kept,
        "rows_quarantined": n_quarantined,
    }
    spark.createDataFrame([tuple(report.values())], ", ".join(f"{k} bigint" for k in report)).write.mode(
        "overwrite"
    ).parquet(sub(folder, "report"))
    report["folder"] = folder
    return report
