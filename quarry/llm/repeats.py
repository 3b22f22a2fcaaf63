"""Periodic runs of words: stretches of a text that repeat with a fixed period.

A suffix automaton holds all stretches of a text, and its suffix links form a
tree. A link-cut structure over that tree keeps where each stretch ended last.
The words are then read in order. Each word accesses the path of the stretches
that end with it and recolours the path's segments with its own place. Every
segment tells an earlier end and the longest stretch that ended there and ends
here again. If that stretch is no shorter than the distance of both ends, the
words repeat with that distance as period, as far back as the stretch reaches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.support import slices

RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
GRAM = 3
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _automaton(words: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each beginning of the words. State 0 is the root."""
    step: list[dict[bytes, int]] = [{}]
    link, length, ends, last = [-1], [0], [], 0
    for word in words:
        new, at = len(step), last
        step.append({})
        length.append(length[last] + 1)
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at < 0:
            link.append(0)
        elif length[to := step[at][word]] == length[at] + 1:
            link.append(to)
        else:
            link.append(new + 1)
            step.append(step[to].copy())
            length.append(length[at] + 1)
            link.append(link[to])
            link[to] = new + 1
            while at >= 0 and step[at].get(word) == to:
                step[at][word] = new + 1
                at = link[at]
        ends.append(new)
        last = new
    return link, length, ends


class LastEnds:
    """Link-cut paths over a tree whose root is node 0; each path knows the place that recoloured it last."""

    def __init__(self, parent: list[int]):
        self.parent, self.upper, self.lower = parent, [0] * len(parent), [0] * len(parent)
        self.seen = [-1] * len(parent)  # held by the top of each splay tree

    def _rotate(self, x: int, y: int) -> None:
        """Lift x over its parent y."""
        parent, upper, lower = self.parent, self.upper, self.lower
        above = parent[y]
        if upper[y] == x:
            inner = upper[y] = lower[x]
            lower[x] = y
        else:
            inner = lower[y] = upper[x]
            upper[x] = y
        if inner:
            parent[inner] = y
        if above and upper[above] == y:
            upper[above] = x
        elif above and lower[above] == y:
            lower[above] = x
        else:
            self.seen[x] = self.seen[y]
        parent[x], parent[y] = above, x

    def _splay(self, x: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        while (y := parent[x]) and (upper[y] == x or lower[y] == x):
            z = parent[y]
            if z and (upper[z] == y or lower[z] == y):
                self._rotate(*((y, z) if (upper[y] == x) == (upper[z] == y) else (x, y)))
                self._rotate(x, parent[x])
            else:
                self._rotate(x, y)

    def access(self, node: int, place: int) -> list[tuple[int, int]]:
        """Recolour the path from node to the root; (deepest node, earlier place) of each segment it had."""
        found, below = [], 0
        while node:
            self._splay(node)
            if (earlier := self.seen[node]) >= 0:
                found.append((node, earlier))
            if self.lower[node]:
                self.seen[self.lower[node]] = earlier
            self.lower[node] = below
            below, node = node, self.parent[node]
        self.seen[below] = place
        return found


def word_runs(words: list[bytes], exponent: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``exponent`` periods and ``least`` words, by start and period."""
    link, length, ends = _automaton(words)
    paths, found = LastEnds(link), {}
    for i, state in enumerate(ends):
        for node, earlier in paths.access(state, i):
            period = i - earlier
            size = length[node] + period
            if size >= least and size >= exponent * period:
                found[i - size + 1, period] = size  # a longer end of the same run replaces the shorter
    return sorted((start, size, period) for (start, period), size in found.items())


def _stretches(words: np.ndarray, text: np.ndarray, exponent: int, least: int) -> list[tuple[int, int]]:
    """Stretches of words outside of which no run lies, given hashes of the words and the number of each word's text.

    A run of period q has exponent * q words or more, so each three neighbouring
    words in it stand there at least exponent - 1 times (for q = 1, least - 2
    times). Places whose three words are rarer in their stretch are cut out,
    until nothing changes. Words are counted by hash: a collision keeps a place
    too many, never one too few.
    """
    shortest = max(least, exponent)
    width = min(GRAM, shortest)
    often = min(exponent - 1, shortest - width + 1)
    at = np.arange(max(0, len(words) - width + 1))
    at = at[text[at] == text[at + width - 1]]
    part, before = text[at], -1
    gram = sum(np.roll(words, -k) * MIX[k] for k in range(width))
    while len(at) != before:
        before = len(at)
        key = (gram[at] + part.astype(np.uint64)) * MIX[before % 3]
        key = (key >> np.uint64(64 - max(12, (4 * before).bit_length()))).astype(np.int64)
        kept = np.bincount(key)[key] >= often if before else np.zeros(0, bool)
        at, part = at[kept], part[kept]
        first = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + 1) | (part[1:] != part[:-1]))) if len(at) else np.zeros(0, int)
        size = np.diff(np.append(first, len(at)))
        part = np.repeat(np.arange(len(first)), size)
        long = np.repeat(size >= shortest - width + 1, size)
        at, part = at[long], part[long]
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(at) else np.zeros(0, int)
    return [(int(at[a]), int(at[b - 1]) + width) for a, b in zip(first, np.append(first[1:], len(at)))]


def text_runs(texts: list[bytes | None], exponent: int = 4, least: int = 6) -> list[dict]:
    """The runs of each text, and the text with each run cut down to its first period."""
    cut = [t.split() if t else [] for t in texts]  # bytes split at ASCII white space only
    counts = np.fromiter(map(len, cut), np.int64, len(cut))
    words = [w for c in cut for w in c]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    begin, found = np.cumsum(counts) - counts, [[] for _ in cut]
    of = np.repeat(np.arange(len(cut)), counts)
    for a, b in _stretches(hashes, of, exponent, least):
        text = int(of[a])
        found[text] += [(a - int(begin[text]) + start, size, period) for start, size, period in word_runs(words[a:b], exponent, least)]
    rows = []
    for parts, runs in zip(cut, found):
        if runs:
            runs.sort(key=lambda r: (r[0], r[2]))
            dropped = np.zeros(len(parts) + 1, np.int64)
            for start, size, period in runs:
                dropped[start + period] += 1
                dropped[start + size] -= 1
            parts = [parts[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)]
        rows.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in runs], "collapsed": b" ".join(parts).decode()})
    return rows


def runs(text: str | Column, exponent: int = 4, least: int = 6) -> Column:
    """Struct of ``runs`` and ``collapsed`` for each text.

    Words are what stands between ASCII white space, numbered from 0. A run is
    a stretch with a smallest period (words that far apart are equal) of at
    least ``exponent`` periods and ``least`` words that cannot be extended.
    ``runs`` lists start, length and period by start, then period.
    ``collapsed`` has the words joined by single spaces, without those that
    follow the first period of a run. Null and empty texts have no runs and
    collapse to an empty text. Whole texts are read; memory grows with the
    longest repeated stretch, by about half a kilobyte a word.
    """
    if exponent < 2:
        raise ValueError("a run has at least two periods")
    kind = pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), ("collapsed", pa.string())])

    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices(batches):
            yield pa.array(text_runs(texts.cast(pa.binary()).to_pylist(), exponent, least), kind)

    return F.arrow_udf(of_texts, RUNS)(text)
