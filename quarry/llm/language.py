"""Language of web pages by Bayesian fusion of several kinds of evidence.

A page's text gives a likelihood per language from byte trigrams. The declared
markup language counts as far as declarations agree with texts over all pages.
The prior comes from the page's host, smoothed by its address suffix, which is
smoothed by all pages; these counts are grouped sums of what the texts say.
"""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.support import materialize, salted_join, slices

BUCKETS = 1 << 16
#: Training reads at most this many texts of each language.
SAMPLE_PER_LANGUAGE = 1000
OPENING = re.compile(r"<(!--|script\b|style\b)?", re.I)
CLOSING = {"!--": re.compile("-->"), "script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I), "": re.compile(">")}
LANG = r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})"
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the log-likelihood of each hashed byte trigram in each of them."""

    languages: list[str]
    likelihood: np.ndarray


def without_markup(page: str) -> str:
    """The text of a page, with a space for each tag, comment, script and style sheet.

    What is opened but never closed counts as a single tag, and a tag without
    its end as text. The page is read forward once, so this takes time in
    proportion to its length whatever it holds.
    """
    parts, at, unclosed = [], 0, set()
    while opening := OPENING.search(page, at):
        kind, end = (opening[1] or "").lower(), None
        if kind and kind not in unclosed and not (end := CLOSING[kind].search(page, opening.end())):
            unclosed.add(kind)
        if not (end := end or CLOSING[""].search(page, opening.start())):
            break
        parts += page[at : opening.start()], " "
        at = end.end()
    return "".join(parts) + page[at:]


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the lower-case text with single spaces."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8).astype(np.uint32)
    return ((data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761)) >> 16


def fit(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn trigram frequencies from texts of known language, at most ``per_language`` of each.

    The texts with the smallest hashes are taken. Rows without text or language are ignored.
    """
    rows = texts.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # Thresholds on the hash keep about per_language texts of each language without sorting any.
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.xxhash64("text") / F.lit(float(1 << 63))
    sample = rows.join(F.broadcast(counts), "lang").where(share < 2 * F.lit(per_language) / F.col("n") - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                sums[lang] = sums.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"])

    table = sample.select("lang", "text").mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(table.column("lang").to_pylist()))
    totals = np.full((BUCKETS, len(names)), 0.5)
    at = np.array([names.index(x) for x in table.column("lang").to_pylist()], int)
    totals[table.column("bucket").to_numpy().astype(int), at] += table.column("n").to_numpy()
    return LanguageModel(names, np.log(totals / totals.sum(axis=0)).astype(np.float32))


def text_evidence(model: LanguageModel, text: str | Column, markup: bool = False) -> Column:
    """Array of log-likelihoods per language; zeros for null and empty texts. ``markup``: leave out tags and scripts."""

    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in slices(batches):
            rows = []
            for t in part.to_pylist():
                t = html.unescape(without_markup(t)) if t and markup else t or ""
                total = np.zeros(len(model.languages))
                grams = trigrams(t) if t.strip() else np.zeros(0, int)
                for k in range(0, len(grams), BUCKETS):
                    total += model.likelihood[grams[k : k + BUCKETS]].sum(axis=0, dtype=float)
                rows.append(total)
            yield pa.array(rows, pa.list_(pa.float64()))

    return F.arrow_udf(of_texts, "array<double>")(text)


def _softmax(scores: Column) -> Column:
    shifted = F.transform(F.array(scores), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))[0]
    return F.transform(F.array(shifted), lambda s: F.transform(s, lambda x: x / F.aggregate(s, F.lit(0.0), lambda a, b: a + b)))[0]


def identify(pages: DataFrame, model: LanguageModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", text_weight: float = 0.1, smoothing: float = 5.0) -> DataFrame:
    """(id, language, probability, text_language, declared, host) for every page.

    ``text_weight`` tempers the text's likelihood, as neighbouring trigrams
    depend on each other. A host's own pages outweigh its suffix once there are
    more than ``smoothing`` of them; the page itself is left out of its own
    prior. Pages without text, declaration or address are judged by the rest;
    with none of these, by all pages. Without any page or language known to
    the model, language is null.
    """
    languages, n = F.array(*[F.lit(x) for x in model.languages]).cast("array<string>"), len(model.languages)
    host = F.lower(F.nullif(F.regexp_extract(F.col(url_col), HOST, 1), F.lit("")))
    seen = pages.select(
        F.col(id_col).alias("id"),
        host.alias("host"),
        F.element_at(F.split(host, r"\."), -1).alias("suffix"),
        F.lower(F.nullif(F.regexp_extract(F.col(html_col), LANG, 1), F.lit(""))).alias("declared"),
        text_evidence(model, html_col, markup=True).alias("evidence"),
    )
    if not n:
        return seen.select(F.col("id").alias(id_col), F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_language"), "declared", "host")
    seen = seen.withColumn("evidence", F.transform("evidence", lambda x: x * text_weight))
    seen = materialize(seen.withColumn("said", _softmax(F.col("evidence"))), "evidence")
    sums = F.array(*[F.sum(F.col("said")[i]) for i in range(n)])
    row = seen.agg(sums.alias("s")).first()["s"]
    whole = np.array([x or 0.0 for x in row]) + 1.0
    overall = F.array(*[F.lit(float(x)) for x in whole / whole.sum()])
    mix = lambda counts, prior: F.zip_with(counts, prior, lambda c, p: c + p * smoothing)
    by_suffix = seen.where("suffix is not null").groupBy("suffix").agg(sums.alias("_s"), F.count(F.lit(1)).alias("_n"))
    by_suffix = by_suffix.select("suffix", F.transform(mix(F.col("_s"), overall), lambda x: x / (F.col("_n") + smoothing)).alias("suffix_prior"))
    by_host = seen.where("host is not null").groupBy("host", "suffix").agg(sums.alias("_s"))
    by_host = salted_join(by_host, by_suffix, ["suffix"], "host").select("host", mix(F.col("_s"), F.col("suffix_prior")).alias("host_counts"))
    total = F.array(*[F.lit(float(x)) for x in whole])
    by_declared = seen.where("declared is not null").groupBy("declared").agg(sums.alias("_s"), F.count(F.lit(1)).alias("_n"))
    by_declared = by_declared.select("declared", F.zip_with("_s", total, lambda c, t: F.log((c + F.col("_n") * smoothing / float(whole.sum())) / (t + smoothing))).alias("agreement"))
    joined = salted_join(salted_join(seen, by_host, ["host"], "id"), by_declared, ["declared"], "id")
    own = F.when(F.col("host_counts").isNotNull(), F.zip_with("host_counts", "said", lambda c, s: F.greatest(c - s, F.lit(1e-6))))
    scores = F.zip_with(F.zip_with("evidence", F.coalesce(own, overall), lambda e, p: e + F.log(p)), F.coalesce("agreement", F.array_repeat(F.lit(0.0), n)), lambda a, b: a + b)
    fused = joined.withColumn("_p", _softmax(scores))
    best = lambda p: F.element_at(languages, F.array_position(p, F.array_max(p)).cast("int"))
    return fused.select(
        F.col("id").alias(id_col),
        best(F.col("_p")).alias("language"),
        F.array_max("_p").alias("probability"),
        F.when(F.array_min("evidence") < 0, best(F.col("said"))).alias("text_language"),
        "declared",
        "host",
    )
