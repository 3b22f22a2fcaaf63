"""Shared pieces of ingest jobs: bounded broadcasts, writes, run reports."""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import job_folder

# Largest lookup table sent whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
# Rows that one task should de-duplicate, join or sort in memory.
ROWS_PER_TASK = 250_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark df for broadcast only after checking it has at most ``limit`` rows.

    Beyond the limit the frame is returned as is and Spark plans a shuffled join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def tasks_for(n_rows: int) -> int:
    """How many tasks of ``ROWS_PER_TASK`` rows n_rows rows fill."""
    return -(-n_rows // ROWS_PER_TASK)


def spread(df: DataFrame, n_rows: int, *keys: str | Column) -> DataFrame:
    """Shuffle df, of about ``n_rows`` rows, by the keys into tasks of about ``ROWS_PER_TASK`` rows.

    Adaptive execution merges partitions by their compressed bytes, so that
    millions of narrow rows can meet in one task. It keeps a number given here.
    """
    tasks = tasks_for(n_rows)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write df to a fresh folder under the shared root and read it back, so later plans start from its rows."""
    folder = job_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def report_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def sub(folder: str, name: str) -> str:
    return os.path.join(folder, name)


@contextmanager
def persisted(df: DataFrame):
    """Keep a frame cached (memory, spilling to disk) for the passes of one job."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()
