"""Jobs that apply the corpus operators to the tables documents, labels, embeddings and pages of a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import embedding_dedup, language, licenses, mixing, neighbours, packing, quality, repeats, simhash, subwords, toxicity, warc
from quarry.session import job_folder

#: Scores from which a document counts as toxic, or as good.
DECISION = 0.3
#: Sources take these weight curves in turn: steady, rising and falling, with integrals 5, 2 and 1.
CURVES = [((0, 5), (1, 5)), ((0, 0), (1, 4)), ((0, 2), (1, 0))]
BUDGET = 1.5
CAPTURED = "2024-01-01T00:00:00Z"
MODEL_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(modulus: int, remainder: int) -> Column:
    """True for documents whose labels are kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == remainder


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(docs, labels.where(~held_out(4, 2)))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    return quality.fit(docs, labels.where(~held_out(5, 0)))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts in all documents, with their licence and similarity."""
    return licenses.license_matches(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it."""
    docs = table(spark, data_dir, "documents")
    model = toxicity_model(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), toxicity.toxicity(model, "text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= DECISION).cast("int").alias("predicted"), "found.sentences")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of equal label."""
    return embedding_dedup.near_duplicates(table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = table(spark, data_dir, "documents")
    model = quality_model(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality.quality(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list the records that come back."""
    path = f"{job_folder(spark, 'page-archives')}/warc"
    warc.write_archives(table(spark, data_dir, "pages"), path, CAPTURED)
    records = warc.read_archives(spark, path, payloads=False).where("type <> 'gap'")
    number = lambda c: F.substring_index(c, ":", -1).try_cast("bigint")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))


def vocabulary(model_file: str | None = None) -> subwords.Pieces:
    """The pieces of a model file, by default of the one in the folder that TOKENIZER_DIR names."""
    return subwords.Pieces.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as sampled piece ids, and whether they decode to the exact text."""
    pieces, docs = vocabulary(), table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", "text", subwords.encode(pieces, "text", "doc_id").alias("pieces"))
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("text").eqNullSafe(subwords.decode(pieces, "pieces")).alias("lossless"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, in order of first use."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"), CURVES, BUDGET, draw_by=["doc_id", "text"])
    taken = F.aggregate("copies", F.lit(0).cast("bigint"), lambda n, c: n + c["words"])
    found = mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.get("copies", 0)["position"].alias("position"))
    return found.repartitionByRange(F.asc_nulls_last("position"), "doc_id").sortWithinPartitions(F.asc_nulls_last("position"), "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, learned from the documents' languages."""
    model = language.fit(table(spark, data_dir, "documents"))
    return language.identify(table(spark, data_dir, "pages"), model)


def packed_windows(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's pieces in full training windows of up to 1,024 tokens, with a checksum of their ids."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = packing.pack(table(spark, data_dir, "documents"), file)
    length = (F.octet_length("ids") / 4).cast("bigint").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: their number, the longest, and digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", repeats.runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (
        found.withColumn("top", longest)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            (-F.col("top.start")).alias("start"),
            "top.length",
            (-F.col("top.period")).alias("period"),
            F.floor(F.col("top.length") * 1000 / -F.col("top.period")).alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
