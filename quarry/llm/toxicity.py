"""Toxicity of documents, learned from document labels by multiple-instance learning over sentences.

A document is toxic if at least one of its sentences is. Sentence
probabilities are therefore combined by noisy-or, 1 - prod(1 - p), and the
sentence weights are fitted through that formula, so labels of whole documents
are enough to find the offending sentences.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.support import labelled_sample, slices

SENTENCE = re.compile(r"[^.!?\n…。！？]+")
WORD = re.compile(r"\w+")
PREFIXES = (4, 5)
#: Training reads at most this many labelled documents of each class.
SAMPLE_PER_CLASS = 2500
RESULT = "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"
KEPT_WORDS = 300_000


def features(word: str) -> list[str]:
    """The word itself and its beginnings, so that unseen forms of a known stem count too."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Non-negative evidence per feature and the log-odds of a sentence without any."""

    weights: dict[str, float]
    bias: float


class _WordEvidence(dict):
    """Summed weights per word, kept for words that were met before."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value = sum(self.weights.get(f, 0.0) for f in features(word))
        return value


def fit_texts(texts: list[str | None], labels: list[int], prior: float, rounds: int = 200, min_docs: int = 3, penalty: float = 2e-5) -> ToxicityModel:
    """Fit sentence weights to document labels; ``prior`` is the share of toxic documents overall.

    Only features found in at least ``min_docs`` toxic documents and more
    common there than elsewhere get a weight; an L1 penalty keeps few of them.
    """
    first = dict(reversed(list(zip(texts, labels))))  # copies of a text say nothing new
    sentences_of = lambda t: [set(WORD.findall(s)) for s in SENTENCE.findall((t or "").lower())]  # formed twice, kept never
    y = np.array(list(first.values()), float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, -30.0 if prior < 1 else 30.0)
    met: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in first.items():
        met[int(label)].update({f for s in sentences_of(text) for w in s for f in features(w)})
    sizes = np.array([np.sum(y == 0), np.sum(y == 1)])
    known = {f: i for i, f in enumerate(sorted(f for f, n in met[1].items() if n >= min_docs and n / sizes[1] > 2 * met[0][f] / sizes[0]))}
    cost = np.where(y == 1, prior / sizes[1], (1 - prior) / sizes[0])
    del met
    doc, plain = [], np.zeros(len(y))
    at, column = [], []
    for d, text in enumerate(first):
        for s in sentences_of(text):
            plain[d] += 1
            if found := [known[f] for w in s for f in features(w) if f in known]:
                at += [len(doc)] * len(found)
                column += found
                doc.append(d)
                plain[d] -= 1
    doc, at, column = (np.array(x, np.int64) for x in (doc, at, column))
    # Proximal gradient steps with a step size per weight; sentences without a known feature share the bias alone.
    w, b, w_sum, b_sum, step = np.ones(len(known)), -6.0, np.full(len(known), 1e-8), 1e-8, 0.5
    for _ in range(rounds):
        z = np.bincount(at, w[column], len(doc)) + b
        safe = np.logaddexp(0, z)  # -log(1 - p)
        clean = np.bincount(doc, safe, len(y)) + plain * np.logaddexp(0, b)
        pull = np.where(y == 1, -1 / np.maximum(np.expm1(np.minimum(clean, 500)), 1e-9), 1.0) * cost
        p, q = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-b))
        g = np.bincount(column, (pull[doc] * p)[at], len(w))
        gb = float(pull[doc] @ p + pull @ plain * q)
        w_sum, b_sum = w_sum + g * g, b_sum + gb * gb
        rate = step / np.sqrt(w_sum)
        w = np.maximum(0, w - rate * (g + penalty))
        b = float(np.clip(b - step * gb / np.sqrt(b_sum), -14, -2))
    return ToxicityModel({f: float(w[i]) for f, i in known.items() if w[i] > 0.05}, b)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the labelled documents, at most ``per_class`` of each class.

    Rows with a null id, null label or a label other than 0 and 1 are ignored.
    With labels of one class only, every document gets that class; without any
    labels every document counts as clean.
    """
    sample, counts = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    rows = sample.toArrow().sort_by([("_label", "ascending"), ("_text", "ascending")])
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_texts(rows.column("_text").to_pylist(), rows.column("_label").to_pylist(), prior)


def score_text(text: str | None, evidence: dict[str, float], bias: float, locate: float = 0.5) -> dict:
    """Noisy-or over the sentences, and the sentences that reach ``locate`` as character spans.

    What a sentence has without any evidence counts once for the whole text, so
    a clean text's score does not grow with its length.
    """
    clean, found, none = 0.0, [], float(np.logaddexp(0, bias))
    for m in SENTENCE.finditer(text or ""):
        z = sum(map(evidence.__getitem__, set(WORD.findall(m[0].lower()))))
        clean = clean or none
        if not z:
            continue
        clean += (safe := float(np.logaddexp(0, z + bias))) - none
        if (p := -np.expm1(-safe)) >= locate:
            found.append({"start": m.start(), "end": m.end(), "score": float(p)})
    return {"score": float(-np.expm1(-clean)), "sentences": found}


def toxicity(model: ToxicityModel, text: str | Column, locate: float = 0.5) -> Column:
    """Struct column: ``score`` (0 to 1) and the offending ``sentences`` with start, end and score.

    Null, empty and blank texts score 0 and have no sentences. Whole texts are
    read, however long.
    """

    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evidence = _WordEvidence(model.weights)
        spans = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        result = pa.struct([("score", pa.float64()), ("sentences", pa.list_(spans))])
        for texts in slices(batches):
            yield pa.array([score_text(t, evidence, model.bias, locate) for t in texts.to_pylist()], result)

    return F.arrow_udf(of_texts, RESULT).asNondeterministic()(text)
