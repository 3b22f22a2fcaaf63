"""The significance tree against a direct search over the rows."""

import numpy as np
import pytest
from quarry.operators.significance import significance_tree


def test_nothing_to_split(spark):
    rows = spark.createDataFrame([(1.0, 2.0)] * 50, "x double, y double")
    assert [(r.n, r.statistic, r.p_value, r.is_leaf) for r in significance_tree(rows, "x", "y").collect()] == [(50, 0.0, 1.0, True)]
    assert significance_tree(rows.where("false"), "x", "y").count() == 0
