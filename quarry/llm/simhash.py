"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

Each text becomes a 64-bit fingerprint of its word shingles. Two texts are
linked if their fingerprints differ in at most ``radius`` bits. Of radius + 1
disjoint bit ranges at least one must then be equal, so only fingerprints that
share a range are compared: all of them, exactly, tile by tile with exclusive-or
and bit counts. Tiles are cut in order of population count, and a pair of tiles
whose counts differ by more than the radius is skipped unread.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.cells import pair_cells
from quarry.llm.components import Forest, connected_components
from quarry.llm.support import materialize, salted_join, slices

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE = 1024
CHUNK = 255 * 257


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        return xxh64_intdigest(b" ".join(tokens), SEED)
    n = len(tokens) - words + 1
    shingles = map(b" ".join, zip(*(tokens[i : i + n] for i in range(words))))
    hashes, ones, left = map(xxh64_intdigest, shingles, repeat(SEED)), np.zeros(64, np.int64), n
    while left:
        size = min(left, CHUNK)
        padded = np.zeros(-(-size // 255) * 255, "<u8")
        padded[:size] = np.fromiter(hashes, np.uint64, size)
        bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        left -= size
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint bigint) of every row; null, empty and blank texts have fingerprint zero."""

    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices(batches):
            yield pa.array(np.array([fingerprint(t, words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return docs.select(F.col(id_col), F.arrow_udf(of_texts, "bigint")(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint"))


def close_pairs(left: np.ndarray, right: np.ndarray | None, radius: int, tile: int = TILE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs, left with right or within left, that differ in at most ``radius`` bits."""

    def ordered(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int, int]]:
        counts = np.bitwise_count(values)
        order = np.argsort(counts, kind="stable")
        return [(at, values[at], int(counts[at[0]]), int(counts[at[-1]])) for at in (order[i : i + tile] for i in range(0, len(order), tile))]

    rows = ordered(left)
    columns = rows if right is None else ordered(right)
    for k, (i, x, low, high) in enumerate(rows):
        for j, y, least, most in columns[k if right is None else 0 :]:
            if least - high > radius or low - most > radius:
                continue
            a, b = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= radius)
            yield i[a], j[b]


def _compare(radius: int):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            columns = {c: batch.column(c) for c in ("tile", "rep", "fingerprint")}
            offsets = columns["rep"].offsets.to_numpy()
            tile, rep, value = (c.values.to_numpy() for c in columns.values())
            a, b = (batch.column(c).to_numpy() for c in "ab")
            for k in range(batch.num_rows):
                at = np.arange(offsets[k], offsets[k + 1])
                at = at[np.argsort(rep[at])]
                mine, bits = tile[at], value[at].view(np.uint64)
                forest = Forest(len(at))
                if a[k] == b[k]:
                    for i, j in close_pairs(bits, None, radius):
                        forest.merge(i, j)
                else:
                    first, second = np.flatnonzero(mine == a[k]), np.flatnonzero(mine == b[k])
                    for i, j in close_pairs(bits[first], bits[second], radius):
                        forest.merge(first[i], second[j])
                nodes, roots = forest.stars()
                src.append(rep[at[nodes]])
                dst.append(rep[at[roots]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    return cells


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, radius: int = RADIUS, tile_rows: int = 8192) -> DataFrame:
    """(id, fingerprint bigint, component_id) for every row of docs.

    component_id is the smallest id that links lead to, the row's own
    included. Equal fingerprints are merged before the comparison, so a large
    group of copies costs no more than one text. Null, empty and blank texts
    have fingerprint zero and link like any other. Rows that repeat an id are
    compared like other rows and each has its own output row; a row whose id
    is null gets its group's component_id too. An empty table gives an empty
    result, and other columns of docs are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("rep")).where("rep is not null")
    widths = [64 // (radius + 1) + (i < 64 % (radius + 1)) for i in range(radius + 1)]
    ranges = [
        F.struct(F.lit(i).alias("part"), F.shiftright("fingerprint", sum(widths[:i])).bitwiseAND((1 << width) - 1).alias("value"))
        for i, width in enumerate(widths)
    ]
    banded = classes.select("rep", "fingerprint", F.explode(F.array(*ranges)).alias("band"))
    cells = pair_cells(banded, "band", "rep", ["rep", "fingerprint"], tile_rows)
    edges = cells.select("a", "b", "tile", "rep", "fingerprint").mapInArrow(_compare(radius), "src bigint, dst bigint")
    components = connected_components(edges)
    merged = (
        prints.groupBy("fingerprint").agg(F.min(id_col).alias("node"), F.count(F.lit(1)).alias("_n"))
        .join(components, "node", "left")
        .where((F.col("_n") > 1) | F.col("component").isNotNull())
        .select("fingerprint", F.coalesce("component", "node").alias("_group"))
    )
    spread = F.coalesce(F.col(id_col), F.lit(0))
    return salted_join(prints, merged, ["fingerprint"], spread).select(id_col, "fingerprint", F.coalesce("_group", id_col).alias("component_id"))
