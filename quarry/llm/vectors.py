"""Common steps of the operators on embedding vectors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components that are not all zero."""
    big = F.lit(float("inf"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < big))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(lists: pa.ListArray) -> np.ndarray:
    """The vectors of an Arrow column, all of one length, as rows in double precision."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 1)


def by_length(lists: pa.ListArray, numbers: Callable[[np.ndarray], list | np.ndarray]) -> pa.ListArray:
    """One list of whole numbers per vector, from a function that takes vectors of one length."""
    found: list = [None] * len(lists)
    lengths = pc.list_value_length(lists).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for i, row in zip(at, numbers(matrix(lists.take(pa.array(at))))):
            found[i] = row
    return pa.array(found, pa.list_(pa.int64()))
