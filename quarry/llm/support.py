"""Helpers shared by the corpus operators: written intermediate tables, joins on hot keys and bounded training samples."""

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import job_folder

SALTS = 16
#: Names of written files: the number of the partition, and of the file within it.
PART = r"^part-(\d+)-.*-c(\d+)\."


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own running tasks.
    """
    path = job_folder(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """df with a bigint column that differs for every row and rises in the order in which the rows were written.

    Spark reads files back in another order than it wrote them, so the number
    comes from each row's file and its place there. Anything but a table that
    Spark wrote in one go is written first.
    """
    written = df._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation"
    files = [re.match(PART, os.path.basename(f)) for f in df.inputFiles()] if written else [None]
    if None in files or len({f.groups() for f in files}) < len(files):
        df = materialize(df, "numbered")
    part = lambda i: F.regexp_extract("_metadata.file_name", PART, i).cast("bigint")
    return df.select("*", (F.shiftleft(part(1), 43) + F.shiftleft(part(2), 33) + F.col("_metadata.row_index")).alias(name))


def salted_join(rows: DataFrame, lookup: DataFrame, key: list[str], spread_by: str | Column, how: str = "left", salts: int = SALTS) -> DataFrame:
    """Join rows to a lookup table with one row per key, spreading each key's rows over ``salts`` tasks.

    A key that holds a third of all rows would otherwise land in one task. The
    lookup rows are repeated once per salt, so the lookup should be narrow.
    """
    copies = lookup.withColumn("_salt", F.explode(F.array(*[F.lit(i) for i in range(salts)])))
    salt = F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")
    return rows.withColumn("_salt", salt).join(copies, [*key, "_salt"], how).drop("_salt")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, dict[int, int]]:
    """At most ``per_class`` labelled documents of each class, and how many labels each class has.

    The sample is the labels whose hashed ids are smallest, so it is the same
    on every run. Only its ids, at most twice ``per_class``, are broadcast.
    """
    clean = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label).cast("int").alias("_label"))
    counts = {r["_label"]: r["n"] for r in clean.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = None
    for value in (0, 1):
        part = clean.where(F.col("_label") == value).orderBy(F.xxhash64(id_col), id_col).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return texts.join(F.broadcast(chosen), id_col).select("_label", "_text"), counts


def slices(batches: Iterator[pa.Array | pa.RecordBatch], rows: int = 256) -> Iterator[pa.Array | pa.RecordBatch]:
    """Cut Arrow arrays or batches into short pieces, so that a task holds few texts and results at a time."""
    for array in batches:
        for at in range(0, len(array), rows):
            yield array.slice(at, rows)
