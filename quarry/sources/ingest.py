"""Ingest jobs for the flight fare and loan application exports.

Each reads with a fixed schema, trims text and turns blanks into nulls,
separates invalid rows into a quarantine with the reason, writes the clean
table and reports row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from quarry.session import job_folder
from quarry.sources.common import sub, write_table
from quarry.sources.readers import read_table

STOPS = ["zero", "one", "two_or_more"]


def blank_to_null(df: DataFrame) -> DataFrame:
    """Trim every string column, make empty strings and NaN null."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            t = F.trim(c)
            exprs.append(F.when(t == "", F.lit(None).cast("string")).otherwise(t).alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            exprs.append(F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def fare_problem(df: DataFrame):
    """The first rule a fare breaks, or null for a valid fare."""
    return (
        F.when(F.col("price").isNull(), F.lit("null_price"))
        .when(F.col("price") < 0, F.lit("negative_price"))
        .when(F.col("duration").isNull(), F.lit("null_duration"))
        .when(F.col("duration") < 0, F.lit("negative_duration"))
        .when(F.col("days_left").isNull() | ~F.col("days_left").between(1, 49), F.lit("days_left_out_of_range"))
        .when(F.col("stops").isNull() | ~F.col("stops").isin(*STOPS), F.lit("unknown_stops"))
    )


def plan_fares(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean fares (one per fare_id) and the quarantined ones with a reason.

    Rows repeated under one fare_id are copies, so one survives per id.
    """
    distinct = blank_to_null(raw).dropDuplicates(["fare_id"])
    flagged = distinct.withColumn("reason", fare_problem(distinct))
    clean = flagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = flagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def clean_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_fares(read_table(spark, data_dir, "flight_fares"))[0]


def run_fares_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> dict:
    folder = job_folder(spark, "flight_fares_ingest", output_dir)
    raw = read_table(spark, data_dir, "flight_fares")
    clean, quarantine = plan_fares(raw)
    write_table(clean, sub(folder, "fares"))
    write_table(quarantine, sub(folder, "quarantine"))
    n_read = raw.count()
    n_distinct = raw.select("fare_id").distinct().count()
    n_quarantined = spark.read.parquet(sub(folder, "quarantine")).count()
    n_written = spark.read.parquet(sub(folder, "fares")).count()
    report = {"rows_read": n_read, "rows_repeated": n_read - n_distinct, "rows_quarantined": n_quarantined, "rows_written": n_written}
    spark.createDataFrame([tuple(report.values())], ", ".join(f"{k} bigint" for k in report)).write.mode("overwrite").parquet(sub(folder, "report"))
    report["folder"] = folder
    return report


def plan_loans(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Applications with a valid key and label, and the rest with a reason."""
    cleaned = blank_to_null(raw)
    per_key = cleaned.filter(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_key.filter(F.col("_n") > 1).select("SK_ID_CURR", F.lit(True).alias("_rep"))
    flagged = cleaned.join(repeated, "SK_ID_CURR", "left").withColumn(
        "reason",
        F.when(F.col("SK_ID_CURR").isNull(), F.lit("null_key"))
        .when(F.col("_rep"), F.lit("repeated_key"))
        .when(F.col("TARGET").isNull() | ~F.col("TARGET").isin(0, 1), F.lit("bad_target")),
    ).drop("_rep")
    clean = flagged.filter(F.col("reason").isNull()).select(*raw.columns)
    quarantine = flagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_loans(read_table(spark, data_dir, "loan_applications"))[0]


def run_loans_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> dict:
    folder = job_folder(spark, "loan_applications_ingest", output_dir)
    raw = read_table(spark, data_dir, "loan_applications")
    clean, quarantine = plan_loans(raw)
    write_table(clean, sub(folder, "applications"))
    write_table(quarantine, sub(folder, "quarantine"))
    report = {
        "rows_read": raw.count(),
        "rows_written": spark.read.parquet(sub(folder, "applications")).count(),
        "rows_quarantined": spark.read.parquet(sub(folder, "quarantine")).count(),
    }
    spark.createDataFrame([tuple(report.values())], ", ".join(f"{k} bigint" for k in report)).write.mode("overwrite").parquet(sub(folder, "report"))
    report["folder"] = folder
    return report
