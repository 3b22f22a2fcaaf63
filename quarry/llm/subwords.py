"""Sampled SentencePiece segmentations that decode back to the exact text.

The pieces that fit into a text form a lattice. Forward filtering sums the
probability of all ways to reach each place; backward sampling then draws the
pieces from the end to the start. Random numbers depend on the row's key, the
word's place and the step alone, so reruns, other batches and other partitions
give the same pieces. No piece reaches over the start of a run of spaces or a
line break, so a text's lattice splits there, and equal words share theirs.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.support import slices

UNIT = re.compile(r"\n| *[^ \n]+| +")
ROWS = 256
SPACE = "▁"
MASK, BEGIN_BITS, HASH_SHIFT = (1 << 64) - 1, 22, np.uint64(48)


def _roll(value: np.ndarray | int, char: np.ndarray | int) -> np.ndarray | int:
    """Hash of a string from the hash of all but its last character."""
    return (value + char + 1) * 0x9E3779B97F4A7C15 & MASK if isinstance(value, int) else (value + char + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """A SentencePiece vocabulary, laid out to look up many substrings at once.

    ``table`` has the bytes of each id. ``hashes`` are the sorted hashes of the
    pieces of text, with their ``ids`` and sampling ``weights``; ``spots`` tells
    where hashes with the same leading bits begin, and ``begins`` marks the
    hashes of all beginnings of pieces. The model's scores are merge
    ranks; a piece of rank r weighs 1 / (r + 3), raised to ``smoothing``: 1
    prefers the most frequent pieces clearly, 0 makes all segmentations
    equally likely.
    """

    table: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    spots: np.ndarray
    begins: np.ndarray
    byte_ids: list[int]
    byte_weight: float
    longest: int

    @classmethod
    def load(cls, model_file: str, smoothing: float = 0.3) -> "Pieces":
        """Read a model with byte fallback on the driver; tasks get the pieces and need no file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        table, known, byte_ids, n, longest = [], {}, [-1] * 256, len(model), 1
        begins = np.zeros(1 << BEGIN_BITS, bool)
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:-1], 16)] = i
                table.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                table.append(b"")
            else:
                text, value = piece.replace(SPACE, " "), 0
                if " " in text.lstrip(" ") or "\n" in text:
                    raise ValueError("pieces may have spaces only in front and no line breaks")
                for char in text:
                    value = _roll(value, ord(char))
                    begins[value >> (64 - BEGIN_BITS)] = True
                table.append(text.encode())
                known[value] = (i, (min(-model.get_score(i), n) + 3) ** -smoothing)
                longest = max(longest, len(text))
        if -1 in byte_ids:
            raise ValueError("the model needs a piece for each byte")
        order = sorted(known)
        ids, weights = np.array([known[h][0] for h in order], np.int32), np.array([known[h][1] for h in order])
        hashes = np.array([*order, MASK], np.uint64)
        spots = np.searchsorted(hashes, np.arange(1 << 16, dtype=np.uint64) << HASH_SHIFT).astype(np.int32)
        return cls(table, hashes, ids, weights, spots, begins, byte_ids, (n + 3.0) ** -smoothing, longest)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of segmentations, each without the space that encoding puts in front."""
        size = np.fromiter(map(len, self.table), np.int64, len(self.table))
        flat, counts = ids.flatten().to_numpy(), pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        width = size[flat]
        end = np.cumsum(width)
        source = np.repeat((np.cumsum(size) - size)[flat] - (end - width), width) + np.arange(end[-1] if len(end) else 0)
        data = np.frombuffer(b"".join(self.table), np.uint8)[source]
        edge = np.append(0, end)[np.append(0, np.cumsum(counts))]
        kept = np.ones(len(data), bool)
        kept[edge[:-1][counts > 0]] = False
        edge -= np.append(0, np.cumsum(counts > 0))
        valid = None if not ids.null_count else pc.is_valid(ids).cast(pa.uint8()).to_numpy()
        mask = None if valid is None else pa.py_buffer(np.packbits(valid, bitorder="little"))
        return pa.Array.from_buffers(pa.large_string(), len(ids), [mask, pa.py_buffer(edge.astype(np.int64)), pa.py_buffer(data[kept])]).cast(pa.string())


def _lattice(units: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces that fit into each unit, ordered by the place where they end.

    Returns for each piece: the cumulated probability of those that end at its
    place, its id (a character without a piece: its negative code point) and
    the first piece that ends where it starts, -1 at the unit's start; and for
    each unit the first piece that ends at its end.
    """
    text = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    # Places are numbered by depth in their unit, then by unit, longest first: units that go on come first at each depth.
    longest_first = np.argsort(-sizes, kind="stable")
    going = len(units) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), "right")
    offset = np.append(0, np.cumsum(going)).astype(np.int32)
    depth = np.repeat(np.arange(len(going), dtype=np.int32), going)
    unit = np.arange(len(text), dtype=np.int32) - offset[depth]
    chars = text[(np.cumsum(sizes) - sizes)[longest_first][unit] + depth].astype(np.uint64)
    end, value, start, found = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.uint64), None, []
    for length in range(1, pieces.longest + 1):
        if length == 1:
            start = end
        else:
            inside = np.flatnonzero(depth[start] + length <= len(going))
            inside = inside[unit[start[inside]] < going[depth[start[inside]] + length - 1]]
            start, value = start[inside], value[inside]
            end = offset[depth[start] + length - 1] + unit[start]
        value = _roll(value, chars[end])
        spot = pieces.spots[value >> HASH_SHIFT]
        wrong = np.flatnonzero(pieces.hashes[spot] < value)
        while len(wrong):
            spot[wrong] += 1
            wrong = wrong[pieces.hashes[spot[wrong]] < value[wrong]]
        hit = np.flatnonzero(pieces.hashes[spot] == value)
        spot = spot[hit]
        found.append((start[hit], end[hit], pieces.ids[spot], pieces.weights[spot]))
        if length == 1:
            bare = np.delete(start, hit)
            code = chars[bare].astype(np.int32)
            found.append((bare, bare, np.where(code < 128, np.array(pieces.byte_ids, np.int32)[np.minimum(code, 127)], -code), np.full(len(bare), pieces.byte_weight)))
        more = np.flatnonzero(pieces.begins[value >> np.uint64(64 - BEGIN_BITS)])
        start, value = start[more], value[more]
    start, end, piece, weight = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(end, kind="stable")
    start, end, piece, weight = start[order], end[order], piece[order], weight[order]
    source = np.where(depth[start] > 0, offset[depth[start] - 1] + unit[start], -1)
    count = np.bincount(end, minlength=len(chars))
    begin = np.append(0, np.cumsum(count))
    # Forward: the weight of all ways to each place, one depth after the other.
    reach = np.ones(len(chars) + 1)
    for j, (low, high) in enumerate(zip(offset, offset[1:])):
        a, b = begin[low], begin[high]
        weight[a:b] *= reach[source[a:b]]
        reach[low:high] = total = np.bincount(end[a:b] - low, weight[a:b], high - low)
        if j > pieces.longest and total.min() < 1e-100:
            small = np.flatnonzero(total < 1e-100)
            for back in range(pieces.longest + 1):
                reach[offset[j - back] + small] *= 1e100
    weight /= np.bincount(end, weight)[end]
    begin = begin[:-1]
    for k in range(1, int(count.max())):
        more = begin[count > k] + k
        weight[more] += weight[more - 1]
    weight[begin + count - 1] = 1.0
    last = np.empty(len(units), np.int64)
    last[longest_first] = begin[offset[sizes[longest_first] - 1] + np.arange(len(units))]
    return weight, piece, np.where(source < 0, -1, begin[source]), last


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) from mixed 64-bit states."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(24)) / float(1 << 40)


def sample(texts: list[str | None], keys: np.ndarray, pieces: Pieces) -> pa.Array:
    """One segmentation per text, drawn with the row's 64-bit key; null for null, empty for empty texts."""
    cut = [UNIT.findall(f" {t}") if t else [] for t in texts]
    counts = np.fromiter(map(len, cut), np.int64, len(cut))
    known = {u: i for i, u in enumerate(dict.fromkeys(chain.from_iterable(cut)))}
    which = np.fromiter(map(known.__getitem__, chain.from_iterable(cut)), np.int64, int(counts.sum()))
    first = np.cumsum(counts) - counts
    place = np.arange(len(which)) - np.repeat(first, counts)
    state = np.repeat(keys.astype(np.uint64), counts) + (place.astype(np.uint64) << np.uint64(20)) * np.uint64(0x9E3779B97F4A7C15)
    at = which
    if known:
        upto, piece, source, last = _lattice(list(known), pieces)
        at = last[which]
    active, step = np.argsort(at), 0  # equal words side by side, so that their pieces are at hand
    at = at[active]
    drawn, lengths = [], np.zeros(len(which), np.int64)
    while len(active):
        draw, arc = _uniform(state[active] + np.uint64((step + 1) * 0xD1342543DE82EF95 & MASK)), at.copy()
        later = np.flatnonzero(upto[arc] <= draw)
        while len(later):
            arc[later] += 1
            later = later[upto[arc[later]] <= draw[later]]
        drawn.append((active, piece[arc]))
        lengths[active] += 1
        at, step = source[arc], step + 1
        active, at = active[at >= 0], at[at >= 0]
    end = np.cumsum(lengths)
    ids = np.zeros(int(end[-1]) if len(end) else 0, np.int32)
    for k, (units, found) in enumerate(drawn):
        ids[end[units] - 1 - k] = found
    per_text = np.add.reduceat(np.append(lengths, 0), np.minimum(first, len(lengths))) * (counts > 0) if len(counts) else counts
    if (odd := np.flatnonzero(ids < 0)).size:  # characters spelled as several bytes
        spelled = [[pieces.byte_ids[b] for b in chr(-ids[i]).encode()] for i in odd]
        width = np.ones(len(ids), np.int64)
        width[odd] = [len(s) for s in spelled]
        per_text = np.diff(np.append(0, np.cumsum(width))[np.append(0, np.cumsum(per_text))])
        longer = np.repeat(ids, width)
        longer[longer < 0] = list(chain.from_iterable(spelled))
        ids = longer
    offsets = pa.array(np.append(0, np.cumsum(per_text)).astype(np.int32), mask=np.append([t is None for t in texts], False))
    return pa.ListArray.from_arrays(offsets, pa.array(ids))


def encode(pieces: Pieces, text: str | Column, key: str | Column, seed: int = 1, check: bool = False) -> Column:
    """Array of piece ids, sampled by the row's key; rows with equal key and text get equal ids.

    Null texts give null, empty texts an empty array. Whole texts are encoded,
    however long, and characters outside the vocabulary are spelled as bytes.
    With ``check``, the ids are decoded at once, and the job fails if a text
    does not come back exactly.
    """

    def of_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts, keys in zip(*(slices([column], ROWS) for column in batch)):
                ids = sample(texts.to_pylist(), keys.to_numpy(), pieces)
                if check and not pieces.decode(ids).equals(texts):
                    raise ValueError("a text does not decode from its pieces")
                yield ids

    return F.arrow_udf(of_texts, "array<int>")(text, F.xxhash64(F.lit(seed), key))


def decode(pieces: Pieces, ids: str | Column) -> Column:
    """The exact text that was encoded."""

    def of_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in slices(batches, ROWS):
            yield pieces.decode(part)

    return F.arrow_udf(of_ids, "string")(ids)
