"""Incremental totals over arriving files, exactly once across restarts.

Each job reads a folder of Parquet files as a stream with a fixed schema,
drops repeated records with streaming de-duplication (state kept in the
checkpoint), aggregates with no watermark so that late records still count,
and rewrites the small result table on every micro-batch. The checkpoint
records which files were consumed, so a stopped job resumes at the first
unprocessed file and never counts a record twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import retail as retail_src
from quarry.sources.common import bounded_broadcast, spread
from quarry.sources.schemas import SCHEMAS


def _state_store(spark: SparkSession) -> None:
    # RocksDB keeps large de-duplication state off the JVM heap.
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def batch_rows(spark: SparkSession, source_dir: str, max_files_per_trigger: int) -> int:
    """About how many of the sales that have arrived so far meet in one micro-batch."""
    arrived = spark.read.schema(SCHEMAS["retail_sales"]).parquet(source_dir)
    return -(-arrived.count() * max_files_per_trigger // max(len(arrived.inputFiles()), max_files_per_trigger))


def income_daily_totals(spark: SparkSession, source_dir: str, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Daily income totals per transaction type from a folder of income files."""
    _state_store(spark)
    stream = spark.readStream.schema(SCHEMAS["income"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    unique = stream.dropDuplicates(["income_id"])
    due = F.col("actual_amount") - F.col("transaction_amount")
    totals = unique.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date", "transaction_type").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("transaction_amount").alias("amount_paid"),
        F.sum("actual_amount").alias("amount_due"), F.sum(F.when(due > 0, due).otherwise(F.lit(0))).alias("receivable"),
    )
    result = os.path.join(folder, "daily_totals")
    q = (
        totals.writeStream.outputMode("complete").foreachBatch(_overwrite(result))
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(result).select(
        "transaction_date", "transaction_type", "n_transactions", "amount_paid", "amount_due",
        F.col("receivable").cast("bigint").alias("receivable"),
    )


def retail_weekly_revenue(spark: SparkSession, source_dir: str, calendar: DataFrame, prices: DataFrame, folder: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Weekly units and revenue per outlet from a folder of raw daily sales files.

    The day-to-week map and the weekly prices are static tables joined to
    each micro-batch; rows with an unparsable date go to a quarantine sink.
    """
    _state_store(spark)
    raw = spark.readStream.schema(SCHEMAS["retail_sales"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    normalised = raw.withColumn("category_of_product", F.lower(F.trim("category_of_product"))).withColumn(
        "_day", retail_src.parse_day(F.col("date")))
    bad = normalised.filter(F.col("_day").isNull()).drop("_day").withColumn("reason", F.lit("unparsable_date"))
    quarantine = (
        bad.writeStream.format("parquet").option("path", os.path.join(folder, "quarantine"))
        .option("checkpointLocation", os.path.join(folder, "checkpoint_quarantine")).trigger(availableNow=True).start()
    )
    valid = normalised.filter(F.col("_day").isNotNull()).select(
        F.col("_day").alias("date"), "product_identifier", "department_identifier", "category_of_product", "outlet", "state", "sales")
    unique = valid.dropDuplicates()
    day_week = (calendar.select(retail_src.parse_day(F.col("date")).alias("date"), "week_id")
                .filter(F.col("date").isNotNull()).dropDuplicates(["date"]))
    # The tasks of the state are as many on the first day as ever after; those that join prices follow the rows.
    n_rows = max(batch_rows(spark, source_dir, max_files_per_trigger), prices.count())
    dated = unique.join(bounded_broadcast(day_week), "date", "left")
    enriched = retail_src.with_week_price(spread(dated, n_rows, *retail_src.PRICE_KEY), prices, n_rows)
    weekly = enriched.filter(F.col("week_id").isNotNull()).groupBy("outlet", "week_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("sales").alias("units"), F.sum(F.col("sales") * F.col("sell_price")).alias("revenue"))
    result = os.path.join(folder, "weekly_revenue")
    q = (
        weekly.writeStream.outputMode("complete").foreachBatch(_overwrite(result))
        .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    quarantine.awaitTermination()
    return spark.read.parquet(result).select("outlet", "week_id", "n_rows", F.col("units").cast("bigint"), "revenue")
