"""Find licence notices and licence texts in documents.

A passage and a template are compared by the Dice coefficient of their word
bigrams, repeats included: twice the shared bigrams over the bigrams of both.
The coefficient can reach a threshold t only if the smaller side has at least
t / (2 - t) times the bigrams of the larger, so templates of other sizes are
never compared. Only the matches are shuffled, to choose the best template of each.

Licences amid other text are found from the word bigrams they share with a
template: where enough of them lie close together, the stretch with the highest
coefficient is a passage too, whatever lines or paragraphs it runs across.
"""

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
License for more details."""

#: Public licence texts and the short notices that stand for them: (licence, text).
TEMPLATES = [
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", GPL_NOTICE),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]


SEPARATOR = r"[^\p{L}\p{N}]+"


def bigrams(tokens: Column) -> Column:
    """Neighbouring words of an array of at least two words."""
    # The outer transform names the array, so it is formed once and not once per use.
    pairs = F.transform(F.array(tokens), lambda t: F.zip_with(F.slice(t, 1, F.size(t) - 1), F.slice(t, 2, F.size(t) - 1), lambda a, b: F.concat_ws(" ", a, b)))
    return pairs[0]


def _words(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def _template(name: str, text: str) -> Column:
    """A template's name, size, distinct bigrams and how often each occurs."""
    tokens = _words(text)
    pairs = [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
    if not pairs:
        raise ValueError(f"the template for {name} has fewer than two words")
    distinct = sorted(set(pairs))
    return F.struct(
        F.lit(name).alias("license"),
        F.lit(len(pairs)).alias("size"),
        F.array(*map(F.lit, distinct)).alias("grams"),
        F.array(*[F.lit(pairs.count(g)) for g in distinct]).alias("times"),
    )


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is formed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _stretches(t: Column, threshold: float) -> Column:
    """Stretches of a text that reach the threshold with template t, from left to right and apart from each other.

    ``t.hits`` are the text's bigrams that the template has, in order. A
    bigram counts as often as the template has it: ``since`` is the place that a
    stretch has to begin after for the hit to count.
    """
    dice = lambda shared, first, last: 2 * shared / (last - first + 1 + t["size"])

    def with_since(h: Column, k: Column) -> Column:
        near = F.slice(t["hits"], F.greatest(F.lit(1), k - t["most"] + 2), F.least(k, t["most"] - 1))
        times = F.element_at(t["times"], F.array_position(t["grams"], h["gram"]).cast("int"))
        same = F.filter(near, lambda x: x["gram"] == h["gram"])
        return F.struct(h["at"].alias("at"), _let(same, lambda x: F.coalesce(F.get(x, F.size(x) - times)["at"], F.lit(0))).alias("since"))

    def search(hits: Column) -> Column:
        def last_of(k: Column, first: Column) -> Column:
            """(coefficient, last) of the best stretch that begins with hit k."""
            start = F.struct(F.lit(0).alias("shared"), F.lit(0.0).alias("dice"), F.lit(0).alias("last"))

            def longer(best: Column, h: Column) -> Column:
                shared = best["shared"] + (h["since"] < first).cast("int")
                return _let(shared, lambda n: F.when(dice(n, first, h["at"]) > best["dice"], F.struct(n.alias("shared"), dice(n, first, h["at"]).alias("dice"), h["at"].alias("last"))).otherwise(F.struct(n.alias("shared"), best["dice"].alias("dice"), best["last"].alias("last"))))

            within = F.filter(F.slice(hits, k + 1, t["most"]), lambda h: h["at"] < first + t["most"])
            return F.aggregate(within, start, longer)

        def trimmed(k: Column, last: Column) -> Column:
            """The best stretch that ends at ``last`` and begins with hit k or later."""
            inside = F.filter(F.slice(hits, k + 1, t["most"]), lambda h: h["at"] <= last)
            counted = lambda first: F.size(F.filter(inside, lambda h: (h["at"] >= first) & (h["since"] < first)))
            options = F.transform(inside, lambda h: _let(counted(h["at"]), lambda n: F.struct(dice(n, h["at"], last).alias("dice"), (-h["at"]).alias("back"), n.alias("shared"))))
            return _let(F.array_max(options), lambda b: F.struct((-b["back"]).alias("first"), last.alias("last"), b["shared"].alias("shared"), b["dice"].alias("dice"), t["license"].alias("license"), t["size"].alias("size")))

        def step(found: Column, k: Column) -> Column:
            first = hits[k]["at"]
            free = (F.size(found) == 0) | (first > F.element_at(F.when(F.size(found) > 0, found), -1)["last"])
            dense = hits[k + t["need"] - 1]["at"] < first + t["most"]
            added = _let(last_of(k, first), lambda b: F.when(b["dice"] >= threshold, F.concat(found, F.array(trimmed(k, b["last"])))).otherwise(found))
            return F.when(free & dense, added).otherwise(found)

        none = F.array().cast("array<struct<first:int,last:int,shared:int,dice:double,license:string,size:int>>")
        return F.aggregate(F.sequence(F.lit(0), F.size(hits) - t["need"]), none, step)

    return _let(F.transform(t["hits"], with_since), search)


def _amid_text(docs: DataFrame, templates: list[tuple[str, str]], threshold: float, cuts: Callable[[Column], Column]) -> DataFrame:
    """(id, license, similarity, passage) of licences amid other text.

    Stretches inside a cut of the text that matches as a whole are left out. Of
    stretches that overlap, the one that shares most with its template stays.
    """
    ratio = threshold / (2 - threshold)
    tokens = [_words(text) for _, text in templates]
    grams = [sorted({f"{a} {b}" for a, b in zip(w, w[1:])}) for w in tokens]
    begins = sorted({w for words in tokens for w in words[:-1]})
    words = F.split(F.lower(F.trim(F.regexp_replace("text", SEPARATOR, " "))), " ")

    def hits(w: Column) -> Column:
        """Places, from 1, of the bigrams that any template has."""
        starts = F.filter(F.sequence(F.lit(1), F.size(w) - 1), lambda i: w[i - 1].isin(begins))
        pairs = F.transform(starts, lambda i: F.struct(i.alias("at"), F.concat_ws(" ", w[i - 1], w[i]).alias("gram")))
        return F.when(F.size(w) > 1, F.filter(pairs, lambda h: h["gram"].isin(sorted(set().union(*grams)))))

    # Generators keep Spark from forming the arrays again for each use.
    known = docs.select("id", "text", F.explode(F.array(_let(words, hits))).alias("hits")).where(F.size("hits") > 0)

    def option(name: str, text: str, own: list[str]) -> Column:
        size = len(_words(text)) - 1
        limits = F.lit(max(1, math.ceil(size * ratio - 1e-9))).alias("need"), F.lit(math.floor(size / ratio + 1e-9)).alias("most")
        return F.struct(_template(name, text).alias("t"), *limits, F.filter("hits", lambda h: h["gram"].isin(own)).alias("hits"))

    likely = F.filter(F.array(*[option(name, text, own) for (name, text), own in zip(templates, grams)]), lambda o: F.size(o["hits"]) >= o["need"])
    flat = lambda o: F.struct(*[o["t"][c].alias(c) for c in ("license", "size", "grams", "times")], *[o[c].alias(c) for c in ("need", "most", "hits")])
    near = known.select("id", "text", F.explode(F.array(likely)).alias("near")).where(F.size("near") > 0)
    found = near.select("id", "text", F.explode(F.array(F.flatten(F.transform("near", lambda o: _let(flat(o), lambda t: _stretches(t, threshold)))))).alias("found")).where(F.size("found") > 0)
    rank = lambda s: F.struct(-s["shared"], -s["dice"], s["license"], s["size"])
    beaten = lambda s: F.exists("found", lambda o: (o["first"] <= s["last"]) & (s["first"] <= o["last"]) & (rank(o) < rank(s)))
    # Each part is a word with what stands before it, so neighbouring parts give the text as it is.
    parts = F.regexp_extract_all("text", F.lit(r"[^\p{L}\p{N}]*+[\p{L}\p{N}]++"), F.lit(0))
    passage = lambda p, s: F.regexp_replace(F.array_join(F.slice(p, s["first"], s["last"] - s["first"] + 2), ""), r"^[^\p{L}\p{N}]+", "")
    named = _let(parts, lambda p: F.transform(F.filter("found", lambda s: ~beaten(s)), lambda s: F.struct(s["license"].alias("license"), s["dice"].alias("similarity"), passage(p, s).alias("passage"), s["shared"].alias("shared"), s["size"].alias("size"))))
    length = lambda c: F.regexp_count(c, F.lit(r"[\p{L}\p{N}]++")) - 1
    whole = lambda s: F.exists(cuts(F.col("text")), lambda c: F.contains(c, s["passage"]) & (2 * s["shared"] >= threshold * (length(c) + s["size"])))
    return found.select("id", "text", F.inline(named)).where(~whole({c: F.col(c) for c in ("passage", "shared", "size")})).select("id", "license", "similarity", "passage")


def license_matches(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, similarity, passage): passages that match a licence, each with its best template.

    Passages are the lines, the paragraphs (between blank lines) and the whole
    text, and amid other text the stretches of words that match best, across
    lines and paragraphs; equal passages of a document count once. Null, empty and one-word texts
    match nothing. Of equally similar templates the first by name is taken.
    """
    options = F.array(*[_template(name, text) for name, text in templates])
    sizes = [len(_words(text)) - 1 for _, text in templates]
    known = sorted({w for _, text in templates for w in _words(text)})
    ratio = threshold / (2 - threshold)
    least, most = min(sizes) * ratio, max(sizes) / ratio
    text = F.col(text_col)
    cuts = lambda text: F.flatten(F.array(F.split(text, r"\r?\n"), F.split(text, r"\r?\n\s*\n"), F.array(text)))
    passages = F.array_distinct(cuts(text))
    # Passages with more words than any template allows are told by their beginning.
    too_long = r"^(?:[^\p{L}\p{N}]*+[\p{L}\p{N}]++){%d}" % (int(most) + 2)
    short = F.filter(passages, lambda p: ~p.rlike(too_long))
    cut = F.transform(short, lambda p: F.struct(p.alias("passage"), F.split(F.trim(F.regexp_replace(F.lower(p), SEPARATOR, " ")), " ").alias("words")))
    counted = docs.select(F.col(id_col), F.inline(cut)).withColumn("_n", F.size("words") - 1).where(F.col("_n").between(least, most))
    # Each shared bigram starts with a word that some template has.
    shared = counted.where(F.size(F.filter("words", lambda w: w.isin(known))) >= F.col("_n") * ratio)
    near = F.filter(options, lambda t: (F.col("_n") >= t["size"] * ratio) & (t["size"] >= F.col("_n") * ratio))
    pairs = shared.withColumn("_grams", bigrams(F.col("words"))).withColumn("_t", F.explode(near))
    found = F.array_intersect("_grams", "_t.grams")
    likely = pairs.withColumn("_found", found).where(F.size("_found") > 0)
    repeats = F.aggregate(
        "_found",
        F.lit(0),
        lambda n, g: n + F.least(F.element_at("_t.times", F.array_position("_t.grams", g).cast("int")), F.size(F.filter("_grams", lambda x: x == g))),
    )
    scored = likely.withColumn("similarity", 2 * repeats / (F.col("_n") + F.col("_t.size"))).where(F.col("similarity") >= threshold)
    amid = _amid_text(docs.select(F.col(id_col).alias("id"), text.alias("text")), templates, threshold, cuts)
    every = scored.select(F.col(id_col).alias("id"), "_t.license", "similarity", "passage").unionByName(amid)
    best = every.groupBy("id", "passage").agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "license")).alias("_best"))
    return best.select(F.col("id").alias(id_col), F.col("_best.license").alias("license"), (-F.col("_best.rank")).alias("similarity"), "passage")
