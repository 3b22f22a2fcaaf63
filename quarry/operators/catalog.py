"""Best catalogue items for each document, by cosine of tf * idf weights.

The weighting is refitted for each document on the catalogue plus that
document. The catalogue becomes an inverted index in which each term carries
the most that it can add to any item's score. A document visits its strongest
terms first; once the rest could not lift a new item among the best k, only the
items found so far are scored, exactly. The index is cut into parts of bounded
size that tasks hold while documents stream past, so what Spark shuffles is k
items per document and part, never the pairs that share a term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import job_folder

#: Terms of items, repeats within an item counted once, that a task holds at a time.
PART_TERMS = 2_000_000
#: Scores closer than this count as equal; they may differ with the order of summation.
DIGITS = 12


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of several ranges, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class CatalogIndex:
    """An inverted and a forward index of one of several parts of a catalogue of n items.

    ``terms`` has columns item_id, term, tf and f, the number of the whole
    catalogue's items with that term. ``item_ids`` also has items without
    terms. Each term of the catalogue and of documents belongs to the part that
    its checksum names, wherever its items are; rows without an item id tell the
    part of such terms.
    """

    def __init__(self, item_ids: np.ndarray, terms: pa.Table, n: int, part: int = 0, parts: int = 1):
        self.ids, self.n, self.part, self.parts = np.sort(item_ids), n, part, parts
        words = pa.concat_arrays([pa.array([], pa.string()), *terms.column("term").chunks]).dictionary_encode()
        self.number = {w: i for i, w in enumerate(words.dictionary.to_pylist())}
        self.own = np.array([self.owns(w) for w in self.number], bool)
        term, f = words.indices.to_numpy().astype(np.int64), terms.column("f").to_numpy().astype(float)
        self.f = np.zeros(len(self.number))
        self.f[term] = f
        real = terms.column("item_id").is_valid().to_numpy()
        term, tf = term[real], terms.column("tf").to_numpy()[real].astype(float)
        item = np.searchsorted(self.ids, terms.column("item_id").drop_null().to_numpy())
        # A text may name the terms in any order; sorted, equal items get equal scores.
        order = np.lexsort((term, item))
        self.terms, self.tf = term[order], tf[order]
        self.begin = np.searchsorted(item[order], np.arange(len(self.ids) + 1))
        order = np.argsort(term, kind="stable")
        self.items, self.item_tf = item[order], tf[order]
        self.first = np.searchsorted(term[order], np.arange(len(self.number) + 1))
        self.shared = np.log((n + 2) / (self.f + 2)) + 1  # idf of terms that the document has, too
        norm = lambda idf: np.sqrt(np.bincount(item, (tf * idf[term]) ** 2, len(self.ids)))
        self.longest, self.shortest = norm(np.log((n + 2) / (self.f + 1)) + 1), norm(self.shared)
        self.most = np.zeros(len(self.number))
        np.maximum.at(self.most, term, tf / self.shortest[item])
        self.most *= self.shared**2
        self.count = np.zeros(len(self.number))  # the current document's terms

    def owns(self, word: str) -> bool:
        return self.parts == 1 or crc32(word.encode()) % self.parts == self.part

    def candidates(self, term: np.ndarray, tf: np.ndarray, k: int) -> np.ndarray:
        """Every item that may be among the k best; fewer than k only if no others share a term."""
        gain = tf * self.most[term]
        order = np.argsort(-gain)
        term, tf, gain = term[order], tf[order], gain[order]
        left = np.append(np.cumsum(gain[::-1])[::-1], 0.0)
        dot, at, step = np.zeros(len(self.ids)), 0, 4
        while at < len(term):
            to = at + step
            part = term[at:to]
            places = _ranges(self.first[part], self.first[part + 1])
            weight = np.repeat(tf[at:to] * self.shared[part] ** 2, self.first[part + 1] - self.first[part])
            dot += np.bincount(self.items[places], weight * self.item_tf[places], len(self.ids))
            at, step = min(to, len(term)), step * 4
            if np.count_nonzero(dot) >= k:
                sure = np.partition(dot / np.maximum(self.longest, 1e-300), -k)[-k] * (1 - 1e-9)
                if left[at] < sure:
                    break
        found = np.flatnonzero(dot)
        if len(found) > k:
            best = dot[found] / self.shortest[found] + left[at]
            least = np.partition(dot[found] / self.longest[found], -k)[-k]
            found = found[best >= least * (1 - 1e-9)]
        return found

    def best(self, words: list[str], k: int, seen: list[int] | None = None, seen_terms: list[str] | None = None) -> tuple[np.ndarray, np.ndarray, float]:
        """Ids and scores of the k best items that were not seen, best first, ties by smaller id, and the document's squared length.

        The weighting leaves out the seen items, whose terms are given once for
        each item. Scores are still to be divided by the document's length, to
        whose square each part contributes the terms that belong to it.
        """
        counts, n, f = Counter(words), self.n, self.f
        known = [(self.number[w], c) for w, c in counts.items() if w in self.number]
        term, tf = np.array([t for t, _ in known], np.int64), np.array([c for _, c in known], float)
        if seen:
            n, f = n - len(seen), f.copy()
            np.subtract.at(f, np.array([self.number[w] for w in seen_terms or () if w in self.number], np.int64), 1)
            unseen = found = np.flatnonzero(~np.isin(self.ids, seen))
        else:
            unseen, found = np.arange(min(len(self.ids), 2 * k)), self.candidates(term, tf, k)
        new = sum(c * c for w, c in counts.items() if w not in self.number and self.owns(w))
        square = ((tf * (np.log((n + 2) / (f[term] + 2)) + 1))[self.own[term]] ** 2).sum() + new * (log((n + 2) / 2) + 1) ** 2
        found = found[self.begin[found] < self.begin[found + 1]]
        score = np.zeros(len(found))
        if len(found):
            self.count[term] = tf
            places = _ranges(self.begin[found], self.begin[found + 1])
            t, own = self.terms[places], self.tf[places]
            both = self.count[t]
            idf = np.log((n + 2) / (f[t] + 1 + (both > 0))) + 1
            starts = np.append(0, np.cumsum(np.diff(self.begin)[found]))[:-1]
            score = np.add.reduceat(both * own * idf**2, starts) / np.sqrt(np.add.reduceat((own * idf) ** 2, starts))
            self.count[term] = 0
            found, score = found[score > 0], score[score > 0]
        if len(found) < k:  # items without a shared term fill the list by id
            rest = unseen[~np.isin(unseen, found)][: k - len(found)]
            found, score = np.append(found, rest), np.append(score, np.zeros(len(rest)))
        order = np.lexsort((self.ids[found], -np.round(score / np.sqrt(square or 1), DIGITS)))[:k]
        return self.ids[found[order]], score[order], float(square)


def match_catalog(docs: DataFrame, items: DataFrame, k: int = 5, seen: DataFrame | None = None, part_terms: int = PART_TERMS) -> DataFrame:
    """(id, rank, item_id, score): the k best catalogue items of each document, ties by smaller item id.

    docs: (id, terms) and items: (item_id, terms), with all terms of a text in an
    array, repeats kept. Rows that repeat an item id make one item. ``seen`` has
    (id, item_id) rows of items that a document was shown before: they are left
    out of its list and of its weighting. Items that share no term with the
    document score 0 and fill the list by id. Rows that repeat an id have one
    list if their terms are equal, and one for each otherwise. Rows without an
    id are left out.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "catalog")
    items = items.where("item_id is not null").select(F.col("item_id").cast("bigint"), "terms")
    counted = items.select("item_id", F.explode("terms").alias("term")).groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    counted.write.parquet(f"{folder}/terms")
    items.select("item_id").distinct().write.parquet(f"{folder}/items")
    terms, ids = spark.read.parquet(f"{folder}/terms"), spark.read.parquet(f"{folder}/items")
    n, parts = ids.count(), max(1, -(-terms.count() // part_terms))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("f"))
    terms = terms.join(counts, "term").select("item_id", "term", "tf", "f")
    # A string of terms reaches Python many times faster than an array of them.
    rows = docs.where("id is not null").select(F.col("id").cast("bigint"), F.coalesce(F.array_join("terms", " "), F.lit("")).alias("terms"))
    if seen is not None:
        shown = seen.select(F.col("id").cast("bigint"), F.col("item_id").cast("bigint")).distinct().join(ids, "item_id")
        words = shown.join(terms.select("item_id", "term"), "item_id").groupBy("id").agg(F.collect_list("term").alias("seen_terms"))
        rows = rows.join(shown.groupBy("id").agg(F.collect_list("item_id").alias("seen")), "id", "left").join(words, "id", "left")

    def search(index) -> DataFrame:
        kinds = [pa.int32(), pa.float64(), pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())]))]

        def of_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for words, *shown in zip(*(c.to_pylist() for c in batch.columns[2:])):
                    items, scores, square = index.value.best(words.split(), k, *shown)
                    found.append((index.value.part, square, [{"item_id": i, "score": s} for i, s in zip(items.tolist(), scores.tolist())]))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, kind) for c, kind in zip(zip(*found), kinds))] if found else [*batch.columns[:2], *(pa.array([], kind) for kind in kinds)], ["id", "text", "part", "square", "items"])

        hashed = rows.select("id", F.xxhash64("terms").alias("text"), *rows.columns[1:])
        return hashed.mapInArrow(of_docs, "id bigint, text bigint, part int, square double, items array<struct<item_id: bigint, score: double>>")

    found = None
    for p in range(parts):
        others = counts.where(F.crc32("term") % parts == p).select(F.lit(None).cast("bigint").alias("item_id"), "term", F.lit(0).cast("bigint").alias("tf"), "f")
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == p)
        items_of_part = ids.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == p)
        index = CatalogIndex(items_of_part.toArrow().column("item_id").to_numpy(), (part.unionAll(others) if parts > 1 else part).toArrow(), n, p, parts)
        best = search(spark.sparkContext.broadcast(index))
        found = best if found is None else found.unionAll(best)
    merged = found.groupBy("id", "text").agg(F.collect_set(F.struct("part", "square", "items")).alias("parts"))
    length = F.sqrt(F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["square"]))
    score = lambda i: F.when(F.col("length") > 0, i["score"] / F.col("length")).otherwise(0.0)
    ranked = F.transform(F.flatten("parts.items"), lambda i: F.struct((-F.bround(score(i), DIGITS)).alias("order"), i["item_id"].alias("item_id"), score(i).alias("score")))
    top = F.slice(F.array_sort(ranked), 1, k)
    listed = merged.withColumn("length", length).select("id", F.posexplode(top).alias("place", "item"))
    return listed.select("id", (F.col("place") + 1).alias("rank"), "item.item_id", "item.score")
