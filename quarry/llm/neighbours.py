"""Nearest neighbours by largest inner product, found with multiprobe p-stable hashing.

Random Gaussian projections, shifted and cut into slots, name a vector's bucket
in each table. A query visits the buckets in the order of their estimated
chance to hold a near vector, until the chances add up to ``success``. The
candidates of all tables are merged and ranked by their exact inner products.
One added component makes all vectors equally long, so that the largest inner
product is the smallest distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.cells import cross_cells
from quarry.llm.support import materialize, numbered, slices
from quarry.llm.vectors import by_length, matrix, usable

TABLES = 2
PROJECTIONS = 3
WIDTH = 1.5
SUCCESS = 0.75
#: Distance at which neighbours are expected, as a share of the longest vector's length.
REACH = 1.1


class Hashing:
    """The projections of all tables for vectors of one dimension, none longer than ``longest``."""

    def __init__(self, dimension: int, longest: float, tables: int, projections: int, width: float, success: float, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.lines = rng.standard_normal((tables, dimension + 1, projections)) / longest
        self.shifts = rng.random((tables, projections)) * width
        self.longest, self.width, self.success = longest, width, success
        self.far = int(np.ceil(4 / width)) + 1

    def _code(self, table: int, slots: np.ndarray) -> np.ndarray:
        code = np.full(slots.shape[:-1], table, np.int64)
        for k in range(slots.shape[-1]):
            code = code * (2 * self.far + 1) + np.clip(slots[..., k], -self.far, self.far) + self.far
        return code

    def own(self, x: np.ndarray) -> list[np.ndarray]:
        """Each vector's bucket in each table."""
        x = np.hstack([x, np.sqrt(np.maximum(0, self.longest**2 - (x * x).sum(axis=1)))[:, None]])
        found = [self._code(t, np.floor((x @ a + b) / self.width).astype(int)) for t, (a, b) in enumerate(zip(self.lines, self.shifts))]
        return list(np.stack(found, 1))

    def visited(self, x: np.ndarray) -> list[np.ndarray]:
        """The buckets that each query visits in all tables, likeliest first within a table."""
        x, slots = np.hstack([x, np.zeros((len(x), 1))]), np.arange(-self.far, self.far + 1)
        scale = self.longest / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
        below = lambda z: 1 / (1 + np.exp(np.clip(-1.702 * z, -500, 500)))  # close to the normal distribution
        grid = np.stack(np.meshgrid(*[slots] * self.lines.shape[2], indexing="ij"), -1).reshape(-1, self.lines.shape[2])
        found: list[list[np.ndarray]] = [[] for _ in x]
        for t, (a, b) in enumerate(zip(self.lines, self.shifts)):
            gap = slots * self.width - ((x * scale) @ a + b)[:, :, None]
            chance = below((gap + self.width) / REACH) - below(gap / REACH)
            codes = self._code(t, grid)
            for i, c in enumerate(chance):
                joint = c[0]
                for other in c[1:]:
                    joint = np.multiply.outer(joint, other)
                order = np.argsort(-joint, axis=None, kind="stable")
                n = int(np.searchsorted(np.cumsum(joint.ravel()[order]), self.success * joint.sum())) + 1
                found[i].append(codes[order[:n]])
        return [np.concatenate(f) for f in found]


def _buckets(vector: Column, query: bool, **settings: float) -> Column:
    def of_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def numbers(x: np.ndarray) -> list[np.ndarray]:
            hashing = Hashing(x.shape[1], **settings)
            return hashing.visited(x) if query else hashing.own(x)

        for batch in slices(batches, 1024):
            yield by_length(batch, numbers)

    return F.arrow_udf(of_vectors, "array<bigint>")(vector)


def _best(k: int):
    names = ["query", "query_id", "row", "vec_id", "score"]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in range(batch.num_rows):
                right, rows, ids = (batch.column(c)[cell].values.to_numpy(zero_copy_only=False) for c in ("right", "row", "id"))
                x = matrix(batch.column("vector")[cell].values)
                q, data, query_rows, data_rows, query_ids, data_ids = x[right], x[~right], rows[right], rows[~right], ids[right], ids[~right]
                out: list[list[np.ndarray]] = [[] for _ in names]
                for at in range(0, len(q), 256):
                    scores = q[at : at + 256] @ data.T
                    scores[query_rows[at : at + 256, None] == data_rows[None, :]] = -np.inf
                    least = np.partition(scores, -min(k, len(data)), axis=1)[:, -min(k, len(data))]
                    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
                    for i, s in enumerate(scores, at):
                        near = np.flatnonzero((s >= least[i - at] - slack[i - at]) & (s > -np.inf))
                        exact = (q[i] * data[near]).sum(axis=1)  # the same for equal vectors, wherever they are
                        order = np.lexsort((data_rows[near], data_ids[near], -exact))[:k]
                        near = near[order]
                        for column, values in zip(out, (np.full(len(near), query_rows[i]), np.full(len(near), query_ids[i]), data_rows[near], data_ids[near], exact[order])):
                            column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names)

    return cells


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH, success: float = SUCCESS, tile_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of each row that ``queries`` selects.

    Nearest first by inner product in double precision, ties by smaller id. A
    query that finds fewer than k candidates in its buckets is compared with
    all rows, so it has fewer only if there are fewer. Vectors are compared
    with those of their own length. Vectors that are null, zero, or hold null
    or non-finite components take no part, nor do rows without an id. Rows
    that repeat an id are vectors of their own: each may be found, and each
    query row has its own ranks. An empty table gives no rows. More projections
    or a smaller width make buckets smaller, for larger or more clustered
    tables.
    """
    fine = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    fine = fine.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(queries, F.lit(False)).alias("query"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("size"))
    fine = numbered(materialize(fine, "vectors"), "row")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    longest = fine.agg(F.max(norm)).first()[0] or 1.0
    settings = {"longest": longest, "tables": tables, "projections": projections, "width": width, "success": success}
    placed = lambda rows, right: rows.select("id", "row", "vector", "size", F.lit(right).alias("right"), F.explode(_buckets(F.col("vector"), right, **settings)).alias("number"))
    key = F.struct("size", "number").alias("bucket")
    both = placed(fine, False).unionAll(placed(fine.where("query"), True)).select("id", "row", "vector", "right", key)
    search = lambda rows: cross_cells(rows, "bucket", "row", ["id", "row", "vector"], tile_rows).select("right", "id", "row", "vector").mapInArrow(_best(k), "query bigint, query_id bigint, row bigint, vec_id bigint, score double").distinct()
    found = materialize(search(materialize(both, "buckets")), "candidates")
    others = fine.groupBy("size").agg((F.count(F.lit(1)) - 1).alias("others"))
    counts = found.groupBy(F.col("query").alias("row")).agg(F.count(F.lit(1)).alias("n"))
    few = F.coalesce("n", F.lit(0)) < F.least(F.lit(k), "others")
    short = materialize(fine.where("query").join(counts, "row", "left").join(others, "size").where(few).select("id", "row", "vector", "size"), "short")
    if not short.isEmpty():
        number = F.lit(0).cast("bigint").alias("number")
        everything = fine.select("id", "row", "vector", "size", F.lit(False).alias("right"), number).unionAll(short.select("*", F.lit(True).alias("right"), number))
        found = found.unionAll(search(everything.select("id", "row", "vector", "right", key))).distinct()
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
