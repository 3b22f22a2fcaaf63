"""File sources and catalogue sinks: labelled file trees, table exports, page
assembly, database tables and views, and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType


def file_manifest(spark: SparkSession, root: str, pattern: str = "*") -> tuple[DataFrame, DataFrame]:
    """List a split/class/file tree without reading file contents.

    Returns (manifest with path, split, label, length) and counts per split and label.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(root)
        .select("path", "length")
    )
    parts = F.split(F.regexp_replace("path", r"^.*?" + root.rstrip("/").split("/")[-1] + "/", ""), "/")
    manifest = files.select("path", F.element_at(parts, 1).alias("split"), F.element_at(parts, 2).alias("label"), "length")
    counts = manifest.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_files"))
    return manifest, counts


def read_export(spark: SparkSession, path: str, schema: StructType, first: int = 1, last: int | None = None,
                na: list[str] | None = None, fmt: str = "csv") -> DataFrame:
    """Read a table export and keep columns first..last (1-based, inclusive);
    blanks and the given markers become null."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("nullValue", "")
    df = reader.format(fmt).load(path)
    keep = df.columns[first - 1:last]
    markers = set(na or []) | {""}
    exprs = []
    for f in df.schema.fields:
        if f.name not in keep:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            t = F.trim(c)
            exprs.append(F.when(t.isin(*markers), F.lit(None).cast("string")).otherwise(t).alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            exprs.append(F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def assemble_documents(pages: DataFrame, id_col: str, order_col: str, text_col: str, sep: str = "") -> DataFrame:
    """Concatenate each document's page texts in page order (ties by text).

    One document's pages are collected together, which is bounded by the document.
    """
    g = pages.groupBy(id_col).agg(F.count(F.lit(1)).alias("n_pages"), F.array_sort(F.collect_list(F.struct(order_col, text_col))).alias("_p"))
    text = F.array_join(F.transform("_p", lambda s: s[text_col]), sep)
    return g.select(id_col, "n_pages", text.alias("text"))


def create_tables(spark: SparkSession, database: str, location: str, tables: dict[str, DataFrame]) -> list[str]:
    """Create a database at a location and write each table into it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
        names.append(f"{database}.{name}")
    return names


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Create or replace a temporary view per table."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def save_model(model, path: str) -> str:
    """Persist a fitted MLlib model or pipeline."""
    model.write().overwrite().save(path)
    return path
