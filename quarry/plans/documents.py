"""Document workload: cleaning, screening scores, tokens, TF-IDF, catalogue
matching, sentiment, skills and word clouds over tables of documents."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.operators.catalog import match_catalog
from quarry.operators.ordering import global_rank
from quarry.operators.textmining import compound, pair_cosine, phrase_counts, postings, sentiment_label, tfidf
from quarry.sources.common import bounded_broadcast, spread
from quarry.sources.readers import read_table

# Letters of an average word and the space after it.
LETTERS_PER_WORD = 6

# A small default lexicon of common English sentiment words (term, valence on a
# -4..4 scale); callers pass a full lexicon table for real use.
DEFAULT_LEXICON = [
    ("good", 1.9), ("great", 3.1), ("excellent", 2.7), ("best", 3.2), ("better", 1.9), ("happy", 2.7), ("love", 3.2),
    ("like", 1.5), ("success", 2.7), ("successful", 2.8), ("strong", 2.3), ("improve", 1.9), ("improved", 2.1),
    ("win", 2.8), ("benefit", 2.0), ("positive", 2.6), ("nice", 1.8), ("well", 1.1), ("clear", 1.6), ("easy", 1.9),
    ("bad", -2.5), ("worse", -2.1), ("worst", -3.1), ("poor", -2.1), ("problem", -1.7), ("problems", -1.7),
    ("fail", -2.5), ("failed", -2.3), ("failure", -2.3), ("hate", -2.7), ("sad", -2.1), ("wrong", -2.1), ("weak", -1.9),
    ("risk", -1.1), ("loss", -1.3), ("difficult", -1.5), ("error", -1.7), ("negative", -2.7), ("angry", -2.3), ("no", -1.2),
]

# A small default skill dictionary; callers pass their own table.
DEFAULT_SKILLS = [
    "python", "sql", "java", "scala", "spark", "excel", "tableau", "statistics", "machine learning", "data analysis",
    "deep learning", "project management", "communication", "leadership", "teamwork", "c++", "r", "data science",
    "natural language processing", "cloud computing",
]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def documents_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and texts, shuffled by id before they become words: windows
    within a document then move no word. Tasks are sized for one row per word."""
    d = documents(spark, data_dir).select("doc_id", "text")
    return spread(d, word_estimate(d), "doc_id")


def word_estimate(docs: DataFrame) -> int:
    return (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // LETTERS_PER_WORD


def lexicon_table(spark: SparkSession, lexicon: DataFrame | None = None) -> DataFrame:
    lex = lexicon if lexicon is not None else spark.createDataFrame(DEFAULT_LEXICON, "term string, valence double")
    return lex.groupBy("term").agg(F.avg("valence").alias("valence"))


def stop_list(stop_words: DataFrame | list[str] | None) -> list[str]:
    """Stop words as a list; a table is small parameter data and is read whole."""
    if stop_words is None:
        return tx.ENGLISH_STOP_WORDS
    if isinstance(stop_words, list):
        return stop_words
    return [r[0] for r in stop_words.select(F.lower(F.col(stop_words.columns[0]))).distinct().collect()]


def cleaned(spark: SparkSession, data_dir: str, stop_words=None) -> DataFrame:
    d = documents(spark, data_dir)
    return d.select("doc_id", "lang", tx.clean_tokens(F.col("text"), stop_list(stop_words)).alias("tokens"))


def resume_clean_text(spark: SparkSession, data_dir: str, stop_words=None) -> DataFrame:
    """Cleaned text of every document and its number of kept tokens."""
    c = cleaned(spark, data_dir, stop_words)
    return c.select("doc_id", F.array_join("tokens", " ").alias("clean_text"), F.size("tokens").alias("n_tokens"))


def _sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(set(words))) + "]"


_WS = r"[\t\n\x0B\f\r\p{Z}]+"
CLEAN_TOKENS_CTE = f"""
WITH c AS (
  SELECT doc_id, lang, list_filter(string_split(regexp_replace(regexp_replace(lower(coalesce(text, '')), '{_WS}', ' ', 'g'),
         '[^\\p{{L}}\\p{{N}} ]', '', 'g'), ' '),
         lambda x: x <> '' AND NOT regexp_full_match(x, '\\p{{Nd}}+') AND NOT list_contains({_sql_list(tx.ENGLISH_STOP_WORDS)}, x)) AS tokens
  FROM documents
)
"""

RESUME_CLEAN_TEXT_SQL = CLEAN_TOKENS_CTE + "SELECT doc_id, array_to_string(tokens, ' ') AS clean_text, CAST(len(tokens) AS INTEGER) AS n_tokens FROM c"

TERM_FREQUENCIES_BY_LANGUAGE_SQL = CLEAN_TOKENS_CTE + """,
w AS (SELECT lang, unnest(tokens) AS word FROM c),
n AS (SELECT lang, word, count(*) AS n FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS rk FROM n)
SELECT lang, word, n, n / max(n) OVER (PARTITION BY lang) AS weight FROM r WHERE rk <= 50
"""


def resume_screening_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening score from the number of distinct lower-cased words, capped at 100."""
    d = documents(spark, data_dir)
    n = tx.distinct_words(F.col("text"))
    return d.select("doc_id", n.alias("distinct_words"), F.least(F.lit(0.2) * n + F.lit(0.6575), F.lit(100.0)).alias("score"))


RESUME_SCREENING_SCORE_SQL = f"""
SELECT doc_id, CAST(len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(text, '')), '{_WS}'), lambda x: x <> ''))) AS INTEGER) AS distinct_words,
       CAST(least(0.2 * len(list_distinct(list_filter(regexp_split_to_array(lower(coalesce(text, '')), '{_WS}'), lambda x: x <> ''))) + 0.6575, 100.0) AS DOUBLE) AS score
FROM documents
"""


def conversation_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation's turns joined in turn order (ties by text) without separator."""
    c = read_table(spark, data_dir, "conversations")
    g = c.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"), F.array_sort(F.collect_list(F.struct("turn", "text"))).alias("_t"))
    text = F.array_join(F.transform("_t", lambda s: s["text"]), "")
    return g.select("conv_id", "n_turns", F.char_length(text).cast("bigint").alias("n_chars"), text.alias("text"))


CONVERSATION_ASSEMBLY_SQL = """
SELECT conv_id, count(*) AS n_turns, CAST(length(coalesce(string_agg(text, '' ORDER BY turn, text), '')) AS BIGINT) AS n_chars,
       coalesce(string_agg(text, '' ORDER BY turn, text), '') AS text
FROM conversations GROUP BY conv_id
"""


def _token_table(docs: DataFrame) -> DataFrame:
    s = docs.select("doc_id", F.posexplode(tx.sentences(F.col("text"))).alias("sent", "sentence"))
    return s.select("doc_id", F.col("sent").cast("int"), F.posexplode(tx.word_tokens(F.col("sentence"))).alias("idx", "word")).select(
        "doc_id", "sent", F.col("idx").cast("int"), "word")


def document_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences and word tokens of every document with their positions."""
    return _token_table(documents(spark, data_dir))


def document_tfidf(spark: SparkSession, data_dir: str, stop_words=None) -> DataFrame:
    """Unit-length TF-IDF weights of every term in every document over the whole corpus."""
    d = documents(spark, data_dir).select("doc_id", "text")
    n_words = word_estimate(d)
    # Texts are shuffled in place of their words, which are many times as large.
    post = postings(spread(d, n_words, "doc_id"), "doc_id", tx.terms(F.col("text")), stop_list(stop_words))
    return tfidf(post, d.count(), n_words).select(F.col("id").alias("doc_id"), "term", "tf", "idf", "weight")


DOCUMENT_TFIDF_SQL = f"""
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM documents),
p AS (SELECT doc_id, term, count(*) AS tf FROM t WHERE NOT list_contains({_sql_list(tx.ENGLISH_STOP_WORDS)}, term) GROUP BY 1, 2),
d AS (SELECT term, count(*) AS df FROM p GROUP BY 1),
w AS (SELECT p.doc_id, p.term, p.tf, ln((1.0 + (SELECT count(*) FROM documents)) / (1.0 + d.df)) + 1 AS idf FROM p JOIN d USING (term))
SELECT doc_id, term, tf, idf, tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY doc_id)) AS weight FROM w
"""


def _sentiment(spark, data_dir, stop_words=None, lexicon=None) -> tuple[DataFrame, DataFrame]:
    c = cleaned(spark, data_dir, stop_words)
    tokens = c.select("doc_id", F.explode("tokens").alias("term"))
    lex = bounded_broadcast(lexicon_table(spark, lexicon))
    return c, tokens.join(lex, "term", "left")


def document_sentiment(spark: SparkSession, data_dir: str, stop_words=None, lexicon: DataFrame | None = None) -> DataFrame:
    """Summed lexicon valence of the cleaned tokens, compound score and label per document."""
    c, scored = _sentiment(spark, data_dir, stop_words, lexicon)
    per = scored.groupBy("doc_id").agg(F.sum(F.coalesce(F.col("valence"), F.lit(0.0))).alias("valence_sum"))
    out = c.select("doc_id").join(per, "doc_id", "left").select("doc_id", F.coalesce(F.col("valence_sum"), F.lit(0.0)).alias("valence_sum"))
    cmp = compound(F.col("valence_sum"))
    return out.select("doc_id", "valence_sum", cmp.alias("compound"), sentiment_label(cmp).alias("label"))


def token_sentiment_mix(spark: SparkSession, data_dir: str, stop_words=None, lexicon: DataFrame | None = None) -> DataFrame:
    """Each cleaned token labelled alone; counts and percentages per document and label."""
    _, scored = _sentiment(spark, data_dir, stop_words, lexicon)
    lab = sentiment_label(compound(F.coalesce(F.col("valence"), F.lit(0.0))))
    g = scored.groupBy("doc_id", lab.alias("label")).agg(F.count(F.lit(1)).alias("n_tokens"))
    return g.withColumn("percent", F.lit(100.0) * F.col("n_tokens") / F.sum("n_tokens").over(Window.partitionBy("doc_id")))


def skills_table(spark: SparkSession, skills: DataFrame | None = None) -> DataFrame:
    s = skills if skills is not None else spark.createDataFrame([(x,) for x in DEFAULT_SKILLS], "skill string")
    return s.select(F.array_join(tx.alnum_tokens(F.col("skill")), " ").alias("phrase")).filter(F.col("phrase") != "").distinct()


def skill_counts(spark: SparkSession, data_dir: str, skills: DataFrame | None = None) -> DataFrame:
    """Occurrences of each dictionary skill (word or phrase, any case) in each document."""
    d = documents(spark, data_dir).select("doc_id", tx.alnum_tokens(F.col("text")).alias("tokens"))
    return phrase_counts(d, "doc_id", "tokens", skills_table(spark, skills)).select("doc_id", F.col("phrase").alias("skill"), "n")


def term_frequencies_by_language(spark: SparkSession, data_dir: str, k: int = 50, stop_words=None) -> DataFrame:
    """Top 50 cleaned words per document language, weighted by the most frequent word."""
    c = cleaned(spark, data_dir, stop_words)
    counts = c.select("lang", F.explode("tokens").alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("lang").orderBy(F.col("n").desc(), F.col("word").asc())
    top = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return top.select("lang", "word", "n", (F.col("n") / F.max("n").over(Window.partitionBy("lang"))).alias("weight"))


def _catalog(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "benchmark")


def resume_catalog_matches(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top five catalogue items per raw document by TF-IDF cosine, weighting refitted
    on the catalogue plus that document."""
    terms = tx.terms(F.col("text")).alias("terms")
    m = match_catalog(documents(spark, data_dir).select(F.col("doc_id").alias("id"), terms), _catalog(spark, data_dir).select("item_id", terms), k)
    return m.select(F.col("id").alias("doc_id"), "rank", "item_id", "score")


def resume_next_questions(spark: SparkSession, data_dir: str, k: int = 5, history: DataFrame | None = None, stop_words=None,
                          output_dir: str | None = None) -> DataFrame:
    """Next five unseen catalogue questions per cleaned document.

    The catalogue is de-duplicated by text (smallest id kept); questions in the
    document's history are removed and the weighting refitted on what
    remains plus the document. The extended history is written beside the result.
    """
    from quarry.session import job_folder
    from quarry.sources.common import sub, write_table

    c = cleaned(spark, data_dir, stop_words).select("doc_id", F.array_join("tokens", " ").alias("text"))
    cat = _catalog(spark, data_dir).groupBy("text").agg(F.min("item_id").alias("item_id"))
    terms = tx.terms(F.col("text")).alias("terms")
    seen = history.select(F.col("doc_id").alias("id"), "item_id") if history is not None else None
    m = match_catalog(c.select(F.col("doc_id").alias("id"), terms), cat.select("item_id", terms), k, seen)
    picks = m.select(F.col("id").alias("doc_id"), "rank", "item_id", "score")
    folder = job_folder(spark, "resume_next_questions", output_dir)
    write_table(picks, sub(folder, "picks"))
    picks = spark.read.parquet(sub(folder, "picks"))
    new_history = picks.select("doc_id", "item_id")
    if history is not None:
        new_history = history.select("doc_id", "item_id").unionByName(new_history).distinct()
    write_table(new_history, sub(folder, "history"))
    return picks


def turn_pair_similarity(spark: SparkSession, data_dir: str, stop_words=None, second_stop_words=None) -> DataFrame:
    """Cosine between each conversation turn and the next, weighting fitted on the pair alone."""
    c = read_table(spark, data_dir, "conversations")
    turns = c.groupBy("conv_id", "turn").agg(F.min("text").alias("text"))
    s1, s2 = stop_list(stop_words), stop_list(second_stop_words)
    clean = turns.select("conv_id", "turn", F.array_join(tx.clean_tokens(F.col("text"), s1), " ").alias("clean"))
    t = clean.select("conv_id", "turn", F.explode(tx.terms(F.col("clean"))).alias("term"))
    if s2:
        t = t.filter(~F.col("term").isin(*sorted(set(s2))))
    post = t.groupBy("conv_id", "turn", "term").agg(F.count(F.lit(1)).alias("tf"))
    pairs = turns.select("conv_id", "turn").join(turns.select("conv_id", (F.col("turn") - 1).alias("turn")), ["conv_id", "turn"])
    left = post.join(pairs, ["conv_id", "turn"])
    right = post.select("conv_id", (F.col("turn") - 1).alias("turn"), "term", "tf").join(pairs, ["conv_id", "turn"])
    sims = pair_cosine(left, right, ["conv_id", "turn"])
    return pairs.join(sims, ["conv_id", "turn"], "left").select("conv_id", "turn", F.coalesce(F.col("similarity"), F.lit(0.0)).alias("similarity"))


def resume_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One screening row per document: distinct-word score, sentiment, best catalogue
    match and number of skill mentions."""
    score = resume_screening_score(spark, data_dir)
    sent = document_sentiment(spark, data_dir).select("doc_id", "compound", "label")
    best = resume_catalog_matches(spark, data_dir).filter(F.col("rank") == 1).select("doc_id", F.col("item_id").alias("top_item_id"), F.col("score").alias("top_score"))
    skills = skill_counts(spark, data_dir).groupBy("doc_id").agg(F.sum("n").alias("skill_mentions"))
    return score.join(sent, "doc_id", "left").join(best, "doc_id", "left").join(skills, "doc_id", "left").select(
        "doc_id", "distinct_words", "score", "compound", "label", "top_item_id", "top_score",
        F.coalesce(F.col("skill_mentions"), F.lit(0)).cast("bigint").alias("skill_mentions"))


def question_draws(spark: SparkSession, data_dir: str, rounds: int = 1, seed: int = 7, per_round: int = 5,
                   history: DataFrame | None = None) -> DataFrame:
    """Up to five random catalogue questions per document and round, never repeating
    a question already shown to that document.

    Each document takes the catalogue in an order of its own: position a * j + b
    modulo the catalogue's size, with a and b drawn from the seed and the
    document and a without common divisor with the size. Such an order never
    repeats, so a document lists only as many items as it needs and has seen.
    Results do not depend on partitioning.
    """
    cat = _catalog(spark, data_dir).where("item_id is not null").select("item_id").distinct()
    places = global_rank(cat, [F.col("item_id").asc()], "_place")
    n_items = places.count()
    docs = documents(spark, data_dir).select("doc_id")
    seen = history.select("doc_id", "item_id").distinct().join(cat, "item_id") if history is not None else spark.createDataFrame([], "doc_id bigint, item_id bigint")
    n_seen = F.coalesce("n_seen", F.lit(0))
    wanted = docs.join(seen.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_seen")), "doc_id", "left").select(
        "doc_id", F.least(F.lit(rounds * per_round), n_items - n_seen).alias("wanted"), n_seen.alias("n_seen")).where("wanted > 0")
    draw = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), "doc_id")
    steps = F.array(*[F.lit(a).cast("bigint") for a in _steps(n_items, seed)])
    step = steps[F.pmod(draw("step"), F.size(steps)).cast("int")]
    turn = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("wanted") + F.col("n_seen") - 1)).alias("turn")
    drawn = wanted.select("doc_id", "wanted", step.alias("step"), F.pmod(draw("start"), F.lit(max(n_items, 1))).alias("start"), turn)
    place = F.pmod(F.col("step") * F.col("turn") + F.col("start"), F.lit(max(n_items, 1))) + 1
    fresh = drawn.withColumn("_place", place).join(places, "_place").join(seen, ["doc_id", "item_id"], "left_anti")
    k = F.row_number().over(Window.partitionBy("doc_id").orderBy("turn"))
    return fresh.withColumn("k", k).where("k <= wanted").select(
        "doc_id", (F.floor((F.col("k") - 1) / per_round) + 1).cast("int").alias("round"),
        (F.pmod(F.col("k") - 1, F.lit(per_round)) + 1).cast("int").alias("position"), "item_id")


def _steps(n: int, seed: int, most: int = 64) -> list[int]:
    """Some numbers below n that share no divisor with it."""
    rng, found = random.Random(seed), {1}
    for _ in range(20 * most):
        a = rng.randrange(1, max(n, 2))
        if len(found) < most and math.gcd(a, n) == 1:
            found.add(a)
    return sorted(found)


# Determiners and adjective suffixes used by the shape tagger below.
DETERMINERS = ["a", "an", "the", "this", "that", "these", "those", "le", "la", "les", "un", "une", "el", "los", "las", "der", "die", "das", "ein", "eine"]


def shape_tag(word, lower, nxt) -> "F.Column":
    """A coarse part-of-speech tag from word shape: DT, CD, PUNCT, NNP, JJ or NN.

    The documents carry no tags; callers with a tagger pass their own tag column.
    """
    return (
        F.when(lower.isin(*DETERMINERS), F.lit("DT"))
        .when(word.rlike(r"^\p{N}+$"), F.lit("CD"))
        .when(~word.rlike(r"[\p{L}\p{N}]"), F.lit("PUNCT"))
        .when(word.rlike(r"^\p{Lu}"), F.lit("NNP"))
        .when(lower.rlike(r"(able|ible|al|ful|ive|ous|less|ic)$"), F.lit("JJ"))
        .otherwise(F.lit("NN"))
    )


def token_features(tokens: DataFrame, tag_col: str = "pos") -> DataFrame:
    """Per-token features for sequence labelling plus B/I/O noun-chunk tags.

    tokens: (doc_id, sent, idx, word, pos). Neighbours come from lag and lead
    within one sentence. A chunk is an optional determiner, any adjectives and
    a noun: a segment starts at every token except an adjective or noun that
    follows a determiner or adjective; segments that end in a noun are chunks.
    """
    w = Window.partitionBy("doc_id", "sent").orderBy("idx")
    lower = F.lower("word")
    base = tokens.select(
        "doc_id", "sent", "idx", "word", F.col(tag_col).alias("pos"), lower.alias("lower"),
        F.substring(lower, -3, 3).alias("suffix3"), F.substring(lower, -2, 2).alias("suffix2"),
        (F.col("word").rlike(r"^\p{Lu}+$") & F.col("word").rlike(r"\p{L}")).alias("is_upper"),
        F.col("word").rlike(r"^\p{Lu}[\p{Ll}']*$").alias("is_title"), F.col("word").rlike(r"^\p{N}+$").alias("is_digit"),
        F.substring(F.col(tag_col), 1, 2).alias("pos_prefix"),
        F.lag("word").over(w).alias("prev_word"), F.lead("word").over(w).alias("next_word"),
        F.lag(tag_col).over(w).alias("prev_pos"), F.lead(tag_col).over(w).alias("next_pos"),
    ).withColumn("bos", F.col("prev_word").isNull()).withColumn("eos", F.col("next_word").isNull())
    nounish = F.col("pos").isin("NN", "NNP", "JJ")
    continues = nounish & F.col("prev_pos").isin("DT", "JJ")
    starts = base.withColumn("_seg", F.sum(F.when(continues, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy("doc_id", "sent", "_seg")
    seg = starts.withColumn("_last_pos", F.last("pos").over(ws.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).withColumn(
        "_first", F.min("idx").over(ws)).withColumn("_chunk", F.col("_last_pos").isin("NN", "NNP") & (F.col("pos").isin("DT", "JJ", "NN", "NNP")))
    chunk = F.when(~F.col("_chunk"), F.lit("O")).when(F.col("idx") == F.col("_first"), F.lit("B-NP")).otherwise(F.lit("I-NP"))
    return seg.select(*[c for c in base.columns], chunk.alias("chunk")).drop()


def document_token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token features and noun-chunk tags of every document, tagged by word shape."""
    t = _token_table(documents_by_id(spark, data_dir))
    w = Window.partitionBy("doc_id", "sent").orderBy("idx")
    tagged = t.withColumn("pos", shape_tag(F.col("word"), F.lower("word"), F.lead("word").over(w)))
    return token_features(tagged)


def noun_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noun phrases of the tagged texts: at most one determiner, any adjectives and one noun, directly after each other.

    A word goes on with the phrase of the word before it if it is an adjective
    or noun after a determiner or adjective; every other word starts anew. What
    ends in a noun is a phrase. Words follow each other by place, then by
    number; only the tags DT, JJ and NN count.
    """
    sentence = Window.partitionBy("text_id", "sent").orderBy("idx", "token_id")
    goes_on = F.col("pos").isin("JJ", "NN") & F.lag("pos").over(sentence).isin("DT", "JJ")
    words = read_table(spark, data_dir, "token_tags").withColumn("starts", F.when(goes_on, 0).otherwise(1))
    parts = words.withColumn("part", F.sum("starts").over(sentence)).where(F.col("pos").isin("DT", "JJ", "NN"))
    word = F.struct("idx", "token_id", "word", "pos")
    phrases = parts.groupBy("text_id", "sent", "part").agg(F.array_sort(F.collect_list(word)).alias("words"))
    first = F.col("words")[0]
    return phrases.where(F.element_at("words", -1)["pos"] == "NN").select(
        first["token_id"].alias("token_id"), "text_id", "sent", first["idx"].alias("first_idx"), F.size("words").alias("n_words"), F.array_join("words.word", " ").alias("phrase"))


NOUN_PHRASES_SQL = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY text_id, sent ORDER BY idx, token_id) AS r FROM token_tags),
n AS (SELECT text_id, sent, r AS last, (SELECT coalesce(max(b.r), 0) FROM t b WHERE b.text_id = a.text_id AND b.sent = a.sent AND b.r < a.r AND b.pos IS DISTINCT FROM 'JJ') AS other
      FROM t a WHERE pos = 'NN'),
p AS (SELECT n.*, CASE WHEN t.pos = 'DT' THEN other ELSE other + 1 END AS start FROM n LEFT JOIN t ON t.text_id = n.text_id AND t.sent = n.sent AND t.r = n.other)
SELECT arg_min(t.token_id, t.r) AS token_id, t.text_id, t.sent, arg_min(t.idx, t.r) AS first_idx, CAST(count(*) AS INTEGER) AS n_words, string_agg(t.word, ' ' ORDER BY t.r) AS phrase
FROM p JOIN t ON t.text_id = p.text_id AND t.sent = p.sent AND t.r BETWEEN p.start AND p.last GROUP BY t.text_id, t.sent, p.last
"""
