"""Order statistics by selection, against NumPy and DuckDB."""

import numpy as np
import pytest
from quarry.operators.profile import describe

PROBS = [0.0, 0.05, 0.5, 0.731, 1.0]


@pytest.fixture(scope="module")
def groups():
    """A large group of distinct values, one of few values, small ones, and one with ties and a null key."""
    rng = np.random.default_rng(2)
    return {"large": rng.lognormal(3, 2, 60_000), "few": rng.integers(0, 4, 50_000) * 1.5, "pair": np.array([3.0, -1.0]), "one": np.array([7.0]), None: np.repeat([1.0, 5.0, 9.0], 5)}


@pytest.fixture(scope="module")
def table(spark, groups):
    rows = [(g, float(v)) for g, x in groups.items() for v in x] + [("large", None), ("void", None)]
    return spark.createDataFrame(rows, "g string, x double").repartition(6)


def test_description_of_continuous_measures(table, groups):
    found = {r.g: r for r in describe(table, ["x"], ["g"]).collect()}
    for g, x in groups.items():
        r = found[g]
        assert (r.n, r.min, r.max) == (len(x), x.min(), x.max())
        assert r.median == pytest.approx(np.median(x)) and r.mad == pytest.approx(1.4826 * np.median(np.abs(x - np.median(x))))
        assert r.sd == (pytest.approx(x.std(ddof=1)) if len(x) > 1 else None)
