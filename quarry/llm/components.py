"""Connected components of a graph whose edges are a distributed table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.support import materialize, salted_join


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(links.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return salted_join(both.where("v > u"), least, ["u"], "v", "inner").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = salted_join(links, least, ["hi"], "lo", "inner")
    moved = joined.where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionAll(least.select("hi", F.col("m").alias("lo"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that is linked to a smaller one.

    ``edges`` has two bigint columns, src and dst. The component is its
    smallest node; that node itself and nodes without edges have no row.
    Large-star and small-star steps alternate until nothing changes; each
    round is written to the shared folder, and only a count and a checksum
    reach the driver.
    """
    links = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).where("hi <> lo").distinct()
    links = materialize(links, "links")
    state = _state(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


class Forest:
    """Merges links among the nodes 0..n-1 of one task into a forest of stars."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def merge(self, i: np.ndarray, j: np.ndarray) -> None:
        root = self.root
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root[:] = up

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Each node that has a smaller root, and that root."""
        nodes = np.flatnonzero(self.root != np.arange(len(self.root)))
        return nodes, self.root[nodes]
