"""Load the app's record export, which holds ten record tables as one nullable struct each.

Exact repeats count once. A key that appears with different content is
quarantined with all its rows, then rows with a null in a required column are.
Omitted status values get their declared defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import job_folder
from quarry.sources.common import persisted, sub, write_table
from quarry.sources.readers import read_table
from quarry.sources.schemas import CARE_NOT_NULL, CARE_RECORDS, DEFAULTS


def checked_records(export: DataFrame, table: str) -> DataFrame:
    """Each distinct record of a table, its number of copies, and the reason why it is not loaded (null: it is)."""
    key = F.col("record")[CARE_RECORDS[table].names[0]]
    records = export.where(F.col(table).isNotNull()).groupBy(F.col(table).alias("record")).agg(F.count("*").alias("n_copies"))
    clashing = records.groupBy(key.alias("clashing")).agg(F.count("*").alias("n")).where("n > 1 AND clashing IS NOT NULL")
    required = [key, *(F.col("record")[column] for column in CARE_NOT_NULL.get(table, []))]
    incomplete = reduce(lambda a, b: a | b, (column.isNull() for column in required))
    reason = F.when(F.col("clashing").isNotNull(), "duplicate_key").when(incomplete, "not_null")
    return records.join(clashing, key == F.col("clashing"), "left").select("record", "n_copies", reason.alias("reason"))


def _loaded(checked: DataFrame, table: str) -> DataFrame:
    return checked.where("reason IS NULL").select("record.*").fillna(DEFAULTS.get(table, {}))


def loaded_records(export: DataFrame, table: str) -> DataFrame:
    """The valid records of one table, planned lazily from the export."""
    return _loaded(checked_records(export, table), table)


def run_load_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write loaded and quarantined records, register the loaded tables as views, and return one row of counts per table."""
    folder = job_folder(spark, "care_records_load", output_dir)
    export = read_table(spark, data_dir, "care_records")
    counts = []
    for table in CARE_RECORDS:
        defaulted = reduce(lambda a, b: a | b, (F.col("record")[c].isNull() for c in DEFAULTS.get(table, {})), F.lit(False))
        with persisted(checked_records(export, table)) as checked:
            write_table(_loaded(checked, table), sub(folder, f"loaded/{table}"))
            quarantined = checked.where("reason IS NOT NULL")
            write_table(quarantined.select(F.lit(table).alias("table_name"), "reason", F.to_json("record").alias("row")), sub(folder, f"quarantine/{table}"))
            loads = F.col("reason").isNull()
            counts.append((table, *checked.agg(
                F.coalesce(F.sum("n_copies"), F.lit(0)), F.coalesce(F.sum(F.col("n_copies") - 1), F.lit(0)),
                F.count_if(~loads), F.count_if(loads), F.count_if(loads & defaulted),
            ).first()))
        spark.read.parquet(sub(folder, f"loaded/{table}")).createOrReplaceTempView(table)
    return spark.createDataFrame(
        counts, "table_name string, n_read bigint, n_repeats bigint, n_quarantined bigint, n_loaded bigint, n_defaulted bigint"
    )
