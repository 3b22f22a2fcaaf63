"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; the signed
axis nearest to the result is its hash. Two rotations name a bucket, several
tables repeat this, and each vector also enters the buckets of its next-best
axes. Pairs that share a bucket are candidates, and their cosine is checked in
double precision.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.cells import pair_cells
from quarry.llm.components import Forest, connected_components
from quarry.llm.support import materialize, numbered, salted_join
from quarry.llm.vectors import by_length, matrix, usable

TABLES = 4
PROBES = 3
BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, d = x.shape
    half = 1
    while half < d:
        x = x.reshape(n, d // (2 * half), 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(n, d)
        half *= 2
    return x


def buckets(x: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = 1) -> np.ndarray:
    """Bucket numbers of each row: for each table its own bucket and the ``probes`` likeliest others.

    A bucket joins the nearest axes of two rotations. The other buckets replace
    one or both of them by the second-nearest, smallest loss first.
    """
    d = 1 << max(1, int(np.ceil(np.log2(x.shape[1]))))
    x = np.pad(x / np.linalg.norm(x, axis=1, keepdims=True), ((0, 0), (0, d - x.shape[1])))
    rng, rows, out = np.random.default_rng(seed), np.arange(len(x)), []
    for table in range(tables):
        axes, losses = [], []
        for _ in range(2):
            y = x
            for _ in range(3):
                y = hadamard(y * rng.choice([-1.0, 1.0], d)) / np.sqrt(d)
            size = np.abs(y)
            order = np.argpartition(size, d - 2, axis=1)[:, -2:]
            order = np.where((size[rows, order[:, 0]] > size[rows, order[:, 1]])[:, None], order, order[:, ::-1])
            axes.append(order * 2 + (y[rows[:, None], order] < 0))
            losses.append(size[rows, order[:, 0]] - size[rows, order[:, 1]])
        (a, b), (la, lb) = axes, losses
        number = lambda i, j: (table * 2 * d + a[:, i]) * 2 * d + b[:, j]
        others, loss = np.stack([number(1, 0), number(0, 1), number(1, 1)], 1), np.stack([la, lb, la + lb], 1)
        out += [number(0, 0)[:, None], np.take_along_axis(others, np.argsort(loss, axis=1, kind="stable"), 1)[:, :probes]]
    return np.hstack(out)


def _buckets(vector: Column, tables: int, probes: int) -> Column:
    def of_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield by_length(batch, lambda x: buckets(x, tables, probes))

    return F.arrow_udf(of_vectors, "array<bigint>")(vector)


def first_shared(left: np.ndarray, right: np.ndarray, tables: int) -> np.ndarray:
    """For pairs of rows of bucket numbers, the first bucket by table and number that both are in."""
    width, found = left.shape[1] // tables, np.full(len(left), np.iinfo(np.int64).max)
    for t in range(tables):
        open_ = np.flatnonzero(found == np.iinfo(np.int64).max)
        a, b = left[open_, t * width : (t + 1) * width], right[open_, t * width : (t + 1) * width]
        same = (a[:, :, None] == b[:, None, :]).any(axis=2)
        found[open_] = np.where(same, a, np.iinfo(np.int64).max).min(axis=1)
    return found


def _compare(threshold: float, tables: int):
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64()), ("links", pa.int64())])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                column = lambda c: batch.column(c)[k].values
                tile, rep, times = (column(c).to_numpy() for c in ("tile", "rep", "times"))
                order = np.argsort(rep)
                tile, rep, times = tile[order], rep[order], times[order]
                x, places = matrix(column("vector"))[order], matrix(column("buckets")).astype(np.int64)[order]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                a, b, bucket = batch.column("a")[k].as_py(), batch.column("b")[k].as_py(), batch.column("bucket")[k].as_py()
                first, second = np.flatnonzero(tile == a), np.flatnonzero(tile == b)
                links, forest = np.zeros(len(rep), np.int64), Forest(len(rep))
                for i in range(0, len(first), BLOCK):
                    for j in range(i if a == b else 0, len(second), BLOCK):
                        p, q = np.nonzero(x[first[i : i + BLOCK]] @ x[second[j : j + BLOCK]].T >= threshold - 1e-9)
                        p, q = first[i + p], second[j + q]
                        near = (p < q) if a == b else np.ones(len(p), bool)
                        p, q = p[near], q[near]
                        sure = np.einsum("ij,ij->i", x[p], x[q]) >= threshold
                        p, q = p[sure], q[sure]
                        # A pair may share several buckets; it counts in the first of them.
                        counted = first_shared(places[p], places[q], tables) == bucket
                        p, q = p[counted], q[counted]
                        links += np.bincount(p, times[q], len(rep)).astype(np.int64) + np.bincount(q, times[p], len(rep)).astype(np.int64)
                        forest.merge(p, q)
                nodes, roots = forest.stars()
                linked = np.flatnonzero(links)
                src, dst = np.concatenate([rep[nodes], rep[linked]]), np.concatenate([rep[roots], rep[linked]])
                n = np.concatenate([np.zeros(len(nodes), np.int64), links[linked]])
                yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst), pa.array(n)], schema=schema)

    return cells


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", tables: int = TABLES, probes: int = PROBES, tile_rows: int = 4096) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Two vectors are linked if their labels are equal and not null, they have
    the same length, they share a bucket, and their cosine is at least
    ``threshold``. Equal vectors are merged before the search and counted as
    links of each other. Vectors that are null, zero, or hold null or
    non-finite components link with nothing, as do rows with a null label or
    id: their component is their own id. Rows that repeat an id count as
    vectors of their own, with their own links; if the id is that of their
    component, all of them are kept. An empty table gives no rows.
    """
    ids, label = F.col(id_col).alias("id"), F.col(label_col)
    fine = usable(F.col(vector_col)) & label.isNotNull()
    same = F.struct(label.alias("label"), F.size(vector_col).alias("size"), F.xxhash64(vector_col).alias("x"), F.hash(vector_col).alias("y"))
    rows = vectors.select(ids, F.when(fine, same).alias("same"), F.col(vector_col).alias("vector"))
    classes = rows.where("same is not null and id is not null").groupBy("same").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("times"), F.first("vector").alias("vector"))
    classes = numbered(materialize(classes.withColumn("buckets", _buckets(F.col("vector"), tables, probes)), "vectors"), "rep")
    placed = classes.select("same.label", "same.size", "rep", "times", "vector", "buckets", F.explode("buckets").alias("bucket"))
    placed = placed.withColumn("key", F.struct("label", "size", "bucket"))
    cells = pair_cells(placed, "key", "rep", ["rep", "times", "vector", "buckets"], tile_rows)
    cells = cells.select("key.bucket", "a", "b", "tile", "rep", "times", "vector", "buckets")
    found = materialize(cells.mapInArrow(_compare(threshold, tables), "src bigint, dst bigint, links bigint"), "pairs")
    components = connected_components(found.where("src <> dst"))
    links = found.where("src = dst").groupBy(F.col("src").alias("rep")).agg(F.sum("links").alias("links"))
    linked = (
        classes.select("same", "rep", "least", "times")
        .join(links, "rep", "left")
        .join(components.withColumnRenamed("node", "rep"), "rep", "left")
        .where((F.col("times") > 1) | F.col("links").isNotNull() | F.col("component").isNotNull())
        .select("same", "rep", "least", (F.col("times") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component"))
    )
    linked = materialize(linked, "linked")
    smallest = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    merged = salted_join(linked, smallest, ["component"], "rep", "inner").select("same", "n_links", "component_id")
    joined = salted_join(rows.select("id", "same"), merged, ["same"], F.coalesce("id", F.lit(0)))
    # A row without an id may equal a linked vector, but has no place in its group.
    own = F.col("id").isNotNull()
    result = joined.select(F.col("id").alias(id_col), F.coalesce(F.when(own, F.col("n_links")), F.lit(0)).cast("bigint").alias("n_links"), F.when(own, F.coalesce("component_id", "id")).alias("component_id"))
    return result.withColumn("kept", F.col(id_col) == F.col("component_id"))
