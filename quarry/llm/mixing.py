"""Mix sources to target weights over the course of a training run.

Each source follows a weight curve over training time from 0 to 1. The integral
of its curve sets the source's share of all words; the running integral tells
how many of its words the training has asked for by any moment. Inverting that
demand gives every document its training position, and range-sorting by
position gives the training order. All work is DataFrame operations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.support import materialize, salted_join

#: A weight curve: (time, weight) points from time 0 to 1, linear in between.
Curve = Sequence[tuple[float, float]]
WORDS = r"[^\x20\x09-\x0D]+"
#: Documents whose running word counts are formed in one task.
BUCKET_ROWS = 2_000


def _segments(curve: Curve) -> Column:
    """The curve as an array of pieces: start, length, first weight, slope, and the integral before and after."""
    pieces, total = [], 0.0
    for (t, w), (t2, w2) in zip(curve, curve[1:]):
        if t2 > t:
            after = total + (t2 - t) * (w + w2) / 2
            pieces.append(F.struct(*[F.lit(float(v)).alias(k) for k, v in zip(("t", "dt", "w", "slope", "before", "after"), (t, t2 - t, w, (w2 - w) / (t2 - t), total, after))]))
            total = after
    if not pieces or total <= 0 or min(w for _, w in curve) < 0:
        raise ValueError("a weight curve needs two points in time, no negative weight and a positive integral")
    return F.array(*pieces)


def source_targets(sizes: DataFrame, curves: Sequence[Curve], budget: float, most: float) -> DataFrame:
    """One row per source: key, words, documents, target and curve.

    Sources in code-point order, null last, take the curves in turn. A target
    is the source's share of ``budget`` times all words, but at most ``most``
    times the source's own words; what exceeds that is shared out again by
    weight until no source is above its limit.
    """
    per_source = sizes.groupBy("key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    n = len(curves)
    turn = F.pmod(F.row_number().over(Window.orderBy("key")) - 1, F.lit(n))
    options = F.array(*[F.struct(_segments(c).alias("curve")) for c in curves])
    ranked = per_source.withColumn("curve", options[turn]["curve"]).withColumn("weight", F.element_at("curve", -1)["after"])
    # In order of limit / weight, the first k sources are at their limit and the others share the rest at one rate.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "key")
    limit = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    filled = (
        ranked.withColumn("_limit", limit)
        .withColumn("_before", F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_weights", F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("_rate", (F.sum("source_size").over(everything) * F.lit(float(budget)) - F.col("_before")) / F.col("_weights"))
        .withColumn("_free", F.min(F.when(F.col("_rate") * F.col("weight") <= F.col("_limit"), F.struct("_before", "_rate"))).over(everything))
    )
    share = F.coalesce(F.col("_free")["_rate"] * F.col("weight"), F.col("_limit"))
    return filled.select("key", "source_size", "documents", "curve", F.least("_limit", share).alias("target"))


def _position(curve: Column, share: Column) -> Column:
    """The time by which the given share (0 to 1) of the curve's integral has passed."""
    wanted = share * F.element_at(curve, -1)["after"]
    piece = F.coalesce(F.get(F.filter(curve, lambda s: (s["after"] > wanted) & (s["after"] > s["before"])), 0), F.element_at(curve, -1))
    rest = F.greatest(wanted - piece["before"], F.lit(0.0))
    root = piece["w"] + F.sqrt(F.greatest(piece["w"] * piece["w"] + piece["slope"] * rest * 2, F.lit(0.0)))
    return piece["t"] + F.least(piece["dt"], F.when(root > 0, rest * 2 / root).otherwise(0.0))


def mix_sources(docs: DataFrame, curves: Sequence[Curve], budget: float = 1.0, most: float = 2.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1, draw_by: Sequence[str] = (), whole: bool = False) -> DataFrame:
    """One row per document: id, size, source_size, target and ``copies``.

    ``size`` counts the text's words between ASCII white space; null and empty
    texts have none. ``copies`` lists each use of the document as (words,
    position): whole copies, except that the last document a source needs is
    used only as far as its target goes. With ``whole`` no document is cut, and
    a source ends at the end of a document, as near to its target as it can.
    Documents that are not used have an empty list. Within a source, documents
    come in an order drawn from ``seed`` and their ids, or the columns
    ``draw_by``, so reruns agree; rows that repeat an id count as documents of
    their own. Null sources form a source; an empty table gives no rows.
    """
    key = F.struct(F.col(source_col).isNull().alias("none"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("name"))
    draw = F.xxhash64(F.lit(seed), *(draw_by or [id_col]))
    sizes = docs.select(
        F.col(id_col).alias("id"),
        key.alias("key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size"),
        (F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))).alias("draw"),
    )
    sizes = materialize(sizes, "sizes")
    sources = materialize(source_targets(sizes, curves, budget, most), "sources")
    placed = salted_join(sizes, sources, ["key"], "id", "inner").withColumn("bucket", F.floor(F.col("draw") * F.ceil(F.col("documents") / BUCKET_ROWS)))
    buckets = placed.groupBy("key", "bucket").agg(F.sum("size").alias("_words"))
    so_far = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("key", "bucket", F.coalesce(F.sum("_words").over(so_far), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("key", "bucket").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    goal = F.floor("target")

    def use(copy: Column) -> Column:
        at = F.col("_start") + copy * F.col("source_size")
        nearest = F.when(at * 2 + F.col("size") <= goal * 2, F.col("size")).otherwise(0)
        words = (nearest if whole else F.greatest(F.lit(0), F.least(F.col("size"), goal - at))).cast("bigint")
        return F.struct(words.alias("words"), _position(F.col("curve"), (at + words / 2) / F.greatest("target", F.lit(1.0))).alias("position"))

    turns = F.sequence(F.lit(0), F.lit(int(-(-most // 1))))
    copies = F.filter(F.transform(turns, lambda i: use(i.cast("bigint"))), lambda c: c["words"] > 0)
    return placed.join(buckets, ["key", "bucket"]).withColumn("_start", start).select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"))


def in_training_order(mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per use of a document: id, copy (from 0), size, words and position, range-sorted by position."""
    uses = mixed.select(id_col, "size", F.posexplode("copies").alias("copy", "use")).select(id_col, "size", "copy", "use.*")
    return uses.repartitionByRange("position", id_col).sortWithinPartitions("position", id_col, "copy")


def training_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs as the mix uses them: repeated or left out, range-sorted by training position.

    A use that stops before the end of a document has only its first words,
    joined by single spaces; all other texts are unchanged. Rows without an id
    cannot be placed and are left out.
    """
    uses = mixed.dropDuplicates([id_col]).select(F.col(id_col).alias("_id"), "size", F.explode("copies").alias("_use"))
    placed = docs.select(F.struct("*").alias("_row")).join(uses, F.col(f"_row.{id_col}") == F.col("_id"))
    ordered = placed.repartitionByRange("_use.position", "_id").sortWithinPartitions("_use.position", "_id")
    words = F.regexp_extract_all(F.col(f"_row.{text_col}"), F.lit(WORDS), F.lit(0))
    text = F.when(F.col("_use.words") < F.col("size"), F.array_join(F.slice(words, F.lit(1), F.col("_use.words").cast("int")), " ")).otherwise(F.col(f"_row.{text_col}"))
    return ordered.select(*[text.alias(c) if c == text_col else F.col(f"_row.{c}") for c in docs.columns])
