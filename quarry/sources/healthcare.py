"""Load the app's operational tables: fixed schemas, primary keys, not-null rules.

Exact repeats count once. A key that is null, or that appears with different
content, is quarantined with all its rows; then rows with a null in a
declared not-null column are quarantined. Key counts are aggregated with a
map-side combine and violating keys are removed by an anti join, which AQE
splits when one key is hot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import job_folder
from quarry.sources.common import sub, write_table
from quarry.sources.readers import read_table
from quarry.sources.schemas import NOT_NULL, PRIMARY_KEYS

APP_TABLES = ["members", "hospitals", "staff", "attendance", "income", "expenses"]


@dataclass
class Loaded:
    table: str
    raw: DataFrame
    loaded: DataFrame
    quarantine: DataFrame


def load(table: str, raw: DataFrame) -> Loaded:
    key = PRIMARY_KEYS[table]
    distinct_rows = raw.dropDuplicates()
    per_key = distinct_rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    clashing = per_key.filter(F.col("_n") > 1).select(key)
    keyed = distinct_rows.filter(F.col(key).isNotNull())
    unique_rows = keyed.join(clashing, key, "left_anti")
    dup_rows = keyed.join(clashing, key, "left_semi").unionByName(distinct_rows.filter(F.col(key).isNull()))
    complete = F.lit(True)
    for c in NOT_NULL[table]:
        complete = complete & F.col(c).isNotNull()
    loaded = unique_rows.filter(complete).select(*raw.columns)
    quarantine = (
        dup_rows.withColumn("reason", F.lit("duplicate_key"))
        .unionByName(unique_rows.filter(~complete).withColumn("reason", F.lit("not_null")))
        .withColumn("table_name", F.lit(table))
    )
    return Loaded(table, raw, loaded, quarantine)


def with_status(table: str, rows: DataFrame) -> DataFrame:
    """The distinct rows with their ``_status`` under the rules of ``load``: loaded, or the quarantine reason."""
    key = PRIMARY_KEYS[table]
    distinct_rows = rows.dropDuplicates()
    clashing = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter((F.col("_n") > 1) & F.col(key).isNotNull())
    missing = F.lit(False)
    for c in NOT_NULL[table]:
        missing = missing | F.col(c).isNull()
    status = F.when(F.col(key).isNull() | F.col("_n").isNotNull(), "duplicate_key").when(missing, "not_null").otherwise("loaded")
    return distinct_rows.join(clashing, key, "left").select(*rows.columns, status.alias("_status"))


def loaded_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The loaded rows of one app table, planned lazily from the raw export."""
    return load(table, read_table(spark, data_dir, table)).loaded


def run_load_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write loaded tables and quarantined rows, register the loaded tables as
    views under their names, and return one row of counts per table."""
    folder = job_folder(spark, "healthcare_load", output_dir)
    rows = []
    for table in APP_TABLES:
        plan = load(table, read_table(spark, data_dir, table))
        write_table(plan.loaded, sub(folder, f"loaded/{table}"))
        quarantine = plan.quarantine.select(
            "table_name", "reason", F.to_json(F.struct(*[F.col(c) for c in plan.raw.columns])).alias("row")
        )
        write_table(quarantine, sub(folder, f"quarantine/{table}"))
        written = spark.read.parquet(sub(folder, f"loaded/{table}"))
        written.createOrReplaceTempView(table)
        n_read = plan.raw.count()
        n_distinct = plan.raw.dropDuplicates().count()
        n_quarantined = spark.read.parquet(sub(folder, f"quarantine/{table}")).count()
        n_loaded = written.count()
        rows.append((table, n_read, n_read - n_distinct, n_quarantined, n_loaded))
    return spark.createDataFrame(
        rows, "table_name string, n_read bigint, n_repeats bigint, n_quarantined bigint, n_loaded bigint"
    )
