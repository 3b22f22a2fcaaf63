"""From raw documents to training tokens, one written table per stage.

Toxic and poor documents go, one document of each group of near-duplicates
stays, the sources are mixed to their target weights in training order, and
the texts are cut into subword pieces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import mixing, quality, queries, simhash, subwords, toxicity
from quarry.llm.support import materialize, numbered


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not count as toxic."""
    model = queries.toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model, "text")["score"] < queries.DECISION)


def good_only(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that count as good."""
    model = queries.quality_model(docs, queries.table(spark, sf_dir, "labels"))
    return docs.where(quality.quality(model, "text") >= queries.DECISION)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or without an id if none has one.

    Rows are told apart by their place in the table, so rows may share an id.
    """
    rows = numbered(docs, "_row")
    groups = simhash.near_duplicates(rows, "_row").select("_row", "component_id")
    members = materialize(groups.join(rows.select("_row", "doc_id", F.xxhash64("text").alias("hash")), "_row"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "hash", "_row")).alias("kept"))
    repeated = materialize(members.select("_row").join(first.select("kept._row"), "_row", "left_anti"), "repeated")
    return rows.join(repeated, "_row", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The whole documents as training uses them, repeated or left out by their source's target, in training order."""
    rows = numbered(docs, "_row")  # documents may share an id or have none
    mix = mixing.mix_sources(rows, queries.CURVES, queries.BUDGET, id_col="_row", draw_by=["doc_id", "text"], whole=True)
    return mixing.training_documents(rows, materialize(mix, "mix"), "_row").select(docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece ids of each document, checked to decode to its exact text, with its position in training order."""
    ordered = numbered(docs, "position").select("doc_id", "position", "text").repartitionByRange("position").sortWithinPartitions("position")
    encoded = ordered.select("doc_id", "position", subwords.encode(queries.vocabulary(), "text", "doc_id", check=True).alias("pieces"))
    return encoded.withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", good_only),
    ("near-duplicates", one_of_each_group),
    ("mixing", mixed_sources),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's table is written before the next one starts."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
