"""Quality of documents by attention-based multiple-instance learning over passages.

Every text is cut into passages of similar length. Each passage is described by
its characters, its repeated words and its word lengths, encoded by a small
layer and weighed by gated attention; the weighted mean of the encodings is
scored. All parts are fitted together from labels of whole documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.support import labelled_sample

PASSAGE_BYTES = 1000
#: Training reads at most this many labelled documents of each class.
SAMPLE_PER_CLASS = 3000
#: Bytes of text that are described at a time.
BLOCK_BYTES = 1 << 20
#: How many labelled empty texts the share of good documents counts for in the score of empty texts.
EMPTY_PRIOR = 2.0
SHAPE = 5
FEATURES = 129 + SHAPE
PRIME = np.uint64(0x9E3779B97F4A7C15)


def _describe(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One feature row per passage data[start:end]; the passages lie side by side."""
    base, n = starts[0], len(starts)
    data = data[base : ends[-1]]
    starts, ends = starts - base, ends - base
    size = (ends - starts).astype(float)
    of = np.repeat(np.arange(n), ends - starts)
    letters = np.bincount(of * 129 + np.minimum(data, 128), minlength=n * 129).reshape(n, 129)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    first = ~space
    first[1:] &= space[:-1] | (of[1:] != of[:-1])
    begin = np.flatnonzero(first)
    words = np.bincount(of[begin], minlength=n)
    shape = np.zeros((n, SHAPE))
    if len(begin):
        # A word's hash is the sum of its mixed bytes times their place in the word.
        place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data)))) if begin[0] == 0 else np.arange(len(data)) - np.concatenate([np.zeros(begin[0], int), np.repeat(begin, np.diff(np.append(begin, len(data))))])
        mixed = np.where(space, np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * PRIME * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)))
        mixed ^= mixed >> np.uint64(29)
        value = np.add.reduceat(mixed, begin)
        again = (value[1:] == value[:-1]) & (of[begin[1:]] == of[begin[:-1]])
        shape[:, 0] = np.bincount(of[begin[1:]], again, n)
        order = np.lexsort((value, of[begin]))
        new = np.ones(len(order), bool)
        new[1:] = (value[order][1:] != value[order][:-1]) | (of[begin[order]][1:] != of[begin[order]][:-1])
        shape[:, 1] = np.bincount(of[begin[order]], new, n)
        shape[:, :2] /= np.maximum(words, 1)[:, None]
    filled = size - letters[:, [9, 10, 11, 12, 13, 32]].sum(axis=1)
    shape[:, 2] = np.log1p(filled / np.maximum(words, 1))
    shape[:, 3] = letters[:, 65:91].sum(axis=1) / np.maximum(filled, 1)
    shape[:, 4] = np.log1p(size) / 10
    return np.hstack([np.sqrt(letters / size[:, None]), shape]).astype(np.float32)


def passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (position of the text, feature row), in order, for all passages of all texts.

    A text of n bytes has n / PASSAGE_BYTES passages, rounded, at least one;
    null and empty texts have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    edge = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    size = np.diff(edge)
    pieces = np.where(size > 0, np.maximum(1, np.rint(size / PASSAGE_BYTES)), 0).astype(np.int64)
    of = np.repeat(np.arange(len(size)), pieces)
    k = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = edge[of] + size[of] * k // pieces[of]
    ends = edge[of] + size[of] * (k + 1) // pieces[of]
    at = 0
    while at < len(of):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        yield of[at:to], _describe(data, starts[at:to], ends[at:to])
        at = to


@dataclass(frozen=True)
class QualityModel:
    """Parameters of the encoder (w, b), the gated attention (v, u, a) and the scorer (c, d)."""

    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]
    constant: float | None = None
    empty: float = 0.0  # score of texts without bytes

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encoding and unnormalised attention of each passage."""
        p = self.parts
        h = np.tanh((x - self.mean) / self.scale @ p["w"] + p["b"])
        return h, np.exp((np.tanh(h @ p["v"]) / (1 + np.exp(-h @ p["u"]))) @ p["a"])


def _gradients(p: dict, x: np.ndarray, doc: np.ndarray, y: np.ndarray, cost: np.ndarray) -> dict:
    n = len(y)
    h = np.tanh(x @ p["w"] + p["b"])
    t, s = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-h @ p["u"]))
    e = np.exp((t * s) @ p["a"])
    a = e / np.bincount(doc, e, n)[doc]
    m = np.zeros((n, h.shape[1]))
    np.add.at(m, doc, a[:, None] * h)
    r = cost * (1 / (1 + np.exp(-(m @ p["c"] + p["d"]))) - y)
    back = r[doc][:, None] * p["c"]
    g = a * ((h - m[doc]) * back).sum(axis=1)  # with respect to the attention's exponent
    gt, gs = g[:, None] * p["a"] * s * (1 - t * t), g[:, None] * p["a"] * t * s * (1 - s)
    gh = (a[:, None] * back + gt @ p["v"].T + gs @ p["u"].T) * (1 - h * h)
    return {"w": x.T @ gh, "b": gh.sum(0), "v": h.T @ gt, "u": h.T @ gs, "a": (t * s).T @ g, "c": m.T @ r, "d": r.sum()}


def fit_passages(x: np.ndarray, doc: np.ndarray, y: np.ndarray, prior: float, width: int = 16, rounds: int = 250, decay: float = 1e-4, seed: int = 1) -> QualityModel:
    """Fit all parts by Adam; row i of x is a passage of document doc[i] with label y[doc[i]]."""
    mean, scale = (x.mean(0), x.std(0) + 0.02) if len(x) else (np.zeros(FEATURES), np.ones(FEATURES))
    if not len(x) or y.min() == y.max():
        return QualityModel(mean, scale, {}, 1.0 if prior > 0 or not len(y) else 0.0)
    x, rng = ((x - mean) / scale).astype(np.float32), np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    p = {"w": draw(x.shape[1], width), "b": np.zeros(width), "v": draw(width, 8), "u": draw(width, 8), "a": draw(8), "c": draw(width), "d": np.array(0.0)}
    cost = np.where(y == 1, prior / max(1, (y == 1).sum()), (1 - prior) / max(1, (y == 0).sum()))
    first, second = ({k: np.zeros_like(v, float) for k, v in p.items()} for _ in range(2))
    for t in range(1, rounds + 1):
        for k, g in _gradients(p, x, doc, y, cost).items():
            g = g + decay * p[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            p[k] = (p[k] - 0.03 * first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
    return QualityModel(mean, scale, p)


def _collect_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column("_label")
        rows: list[list] = [[] for _ in range(batch.num_rows)]
        for of, x in passages(batch.column("_text")):
            for i in np.unique(of):
                rows[i].append(x[of == i].tobytes())
        yield pa.RecordBatch.from_arrays([label, pa.array([b"".join(r) for r in rows], pa.binary())], ["label", "passages"])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from the labelled documents, at most ``per_class`` of each class.

    Rows with a null id, null label or a label other than 0 and 1 are ignored.
    Null and empty texts have no passages; they share one score, the good part
    of their labels drawn towards that of all labels. With labels of one class
    only, every document gets that class; without any labels, as for empty
    tables, every document that has text counts as good.
    """
    sample, counts = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    rows = sample.mapInArrow(_collect_passages, "label int, passages binary").toArrow().sort_by([("label", "ascending"), ("passages", "ascending")])
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows.column("passages").to_pylist()]
    full = [i for i, b in enumerate(bags) if len(b)]
    x = np.concatenate([bags[i] for i in full]) if full else np.zeros((0, FEATURES), np.float32)
    labels = np.array(rows.column("label").to_pylist(), float)
    doc = np.repeat(np.arange(len(full)), [len(bags[i]) for i in full])
    good = counts.get(1, 0) / max(1, sum(counts.values()))
    # Each class may be sampled at another rate, so its empty texts stand for as many as it has labels.
    empty = [sum(len(b) == 0 for b, y in zip(bags, labels) if y == c) * counts.get(c, 0) / max(1, (labels == c).sum()) for c in (0, 1)]
    return replace(fit_passages(x, doc, labels[full], good), empty=(empty[1] + EMPTY_PRIOR * good) / (sum(empty) + EMPTY_PRIOR))


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Scores of a batch."""
    if model.constant is not None:
        return np.where([bool(t) for t in texts.to_pylist()], model.constant, model.empty)
    width = len(model.parts["c"])
    total, weight = np.zeros((len(texts), width)), np.zeros(len(texts))
    for of, x in passages(texts):
        h, e = model.encode(x)
        weight += np.bincount(of, e, len(texts))
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        total[of[first]] += np.add.reduceat(e[:, None] * h, first)
    score = 1 / (1 + np.exp(-(total / np.maximum(weight, 1e-300)[:, None] @ model.parts["c"] + model.parts["d"])))
    return np.where(weight > 0, score, model.empty)


def quality(model: QualityModel, text: str | Column) -> Column:
    """Score between 0 and 1; higher means that a document is more likely good.

    Null and empty texts share one score. Whole texts are read, however long.
    """

    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts, model), pa.float64())

    return F.arrow_udf(of_texts, "double").asNondeterministic()(text)
