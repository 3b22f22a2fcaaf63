"""Readers for Parquet and CSV inputs with explicit schemas, and small literal tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, null_value: str = "") -> DataFrame:
    """Header CSV (BOM, CRLF and quoted commas are handled by the CSV source)."""
    reader = spark.read.option("header", True).option("nullValue", null_value).option("multiLine", False)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str | StructType) -> DataFrame:
    """A small caller-given table: lookups, parameters, what-if cases."""
    return spark.createDataFrame(rows, schema)
