"""Merge later deliveries of the app tables into the loaded tables by primary key.

Each table keeps a store of the distinct rows delivered so far, partitioned
into buckets by a hash of the key, and every row carries its status: loaded,
or the quarantine reason (a key that arrived with different contents, or a
null key, quarantines all its rows; a row missing a declared value is
quarantined alone). A batch only rewrites the buckets it touches (dynamic
partition overwrite), after staging them in a separate folder so that
nothing is overwritten while being read; the loaded table and the
quarantine side table are filters of the store. A log entry per merged
batch makes a re-run of that batch a no-op and lets a restart resume at the
first unmerged batch; the same log carries the rows read for the counts.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.sources.healthcare import with_status
from quarry.sources.schemas import PRIMARY_KEYS

BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _bucket(key: str):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)).cast("int")


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: str, folder: str) -> bool:
    """Merge one delivery; returns False when the batch was merged before."""
    log = os.path.join(folder, "log", table, f"batch={batch_id}")
    if _exists(spark, log):
        return False
    key = PRIMARY_KEYS[table]
    cols = batch.columns
    store = os.path.join(folder, "store", table)
    rows = batch.withColumn("_bucket", _bucket(key))
    sizes = {r["_bucket"]: r["count"] for r in rows.groupBy("_bucket").count().collect()}
    touched = list(sizes)
    merged = batch
    if _exists(spark, store) and touched:
        stored = StructType([*rows.schema.fields, StructField("_status", StringType())])
        old = spark.read.schema(stored).parquet(store).filter(F.col("_bucket").isin(*touched))
        merged = merged.unionByName(old.select(*cols))
    # Status of every distinct row of the touched buckets: loaded or the quarantine reason.
    # Rebalanced, a bucket is one file and not one from every task; AQE splits large ones.
    status = with_status(table, merged).withColumn("_bucket", _bucket(key)).hint("rebalance", "_bucket")
    staging = os.path.join(folder, "staging", table, f"batch={batch_id}")
    status.write.mode("overwrite").partitionBy("_bucket").parquet(staging)
    staged = spark.read.schema(status.schema).parquet(staging)  # an empty delivery writes no file to tell it from
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(store)
    spark.createDataFrame([(batch_id, sum(sizes.values()))], "batch_id string, n_read bigint").write.mode("overwrite").parquet(log)
    return True


def merged_counts(spark: SparkSession, folder: str, tables: list[str]) -> DataFrame:
    rows = []
    for t in tables:
        n_read = spark.read.parquet(os.path.join(folder, "log", t)).agg(F.sum("n_read")).collect()[0][0] or 0
        c = spark.read.parquet(os.path.join(folder, "store", t)).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("_status") == "loaded").alias("loaded")).collect()[0]
        rows.append((t, int(n_read), int(n_read - c["n"]), int(c["n"] - c["loaded"]), int(c["loaded"])))
    return spark.createDataFrame(rows, "table_name string, n_read bigint, n_repeats bigint, n_quarantined bigint, n_loaded bigint")


def merge_deliveries(spark: SparkSession, deliveries: dict[str, list[tuple[str, DataFrame]]], folder: str) -> DataFrame:
    """Merge every table's batches in order, skipping batches merged before, and
    return one row of counts per table. Tables do not depend on each other and
    are merged side by side, so small batches leave no executor idle."""
    def merge_table(table: str) -> None:
        for batch_id, df in deliveries[table]:
            merge_batch(spark, table, df, batch_id, folder)

    with ThreadPoolExecutor(max(1, len(deliveries))) as pool:
        list(pool.map(merge_table, deliveries))
    return merged_counts(spark, folder, list(deliveries))


def loaded(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The loaded rows of a merged table."""
    return spark.read.parquet(os.path.join(folder, "store", table)).filter(F.col("_status") == "loaded").drop("_status", "_bucket")


def quarantined(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The side table of quarantined rows with their reason."""
    return spark.read.parquet(os.path.join(folder, "store", table)).filter(F.col("_status") != "loaded").withColumnRenamed(
        "_status", "reason").drop("_bucket")
