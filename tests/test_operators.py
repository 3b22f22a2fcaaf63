import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import evaluation as ev
from quarry.operators import features as fe
from quarry.operators import tables as tb
from quarry.sources import files


@pytest.fixture(scope="module")
def small(spark):
    rows = [(1, "a", 1.0, None, 2015, 10), (2, "b", 2.0, 5.0, 2015, 12), (3, "a", None, 7.0, 2016, 9), (4, "c", 4.0, 1.0, 2016, 30), (5, "a", 10.0, 3.0, 2016, 31)]
    return spark.createDataFrame(rows, "id long, g string, x double, y double, yr int, recency int")


def test_row_ops_and_flags(spark, small):
    r = small.select("id", fe.row_sum(["x", "y"]).alias("s"), fe.row_sum(["x", "y"], True).alias("s0"), fe.row_max(["x", "y"]).alias("m"),
                     fe.indicator(F.col("recency") <= 30).alias("f"), fe.cut(F.col("recency"), [0, 10, 30], ["low", "mid"]).alias("c"),
                     fe.cut(F.col("yr"), [2010, 2016, 2020], None, right=False).alias("b")).orderBy("id").collect()
    assert [x.s for x in r] == [None, 7.0, None, 5.0, 13.0]
    assert [x.s0 for x in r] == [1.0, 7.0, 7.0, 5.0, 13.0]
    assert [x.m for x in r] == [None, 5.0, None, 4.0, 10.0]
    assert [x.f for x in r] == [1, 1, 1, 1, 0]
    assert [x.c for x in r] == ["low", "mid", "low", "mid", None]
    assert [x.b for x in r] == ["[2010,2016)", "[2010,2016)", "[2016,2020)", "[2016,2020)", "[2016,2020)"]


def test_impute_standardize_levels(spark, small):
    imp = {r.id: r.x for r in fe.impute_mean(small, ["x"]).collect()}
    assert imp[3] == pytest.approx((1 + 2 + 4 + 10) / 4)
    z = [r.x for r in fe.standardize(small.filter("x is not null"), ["x"]).orderBy("id").collect()]
    v = np.array([1.0, 2.0, 4.0, 10.0])
    assert np.allclose(z, (v - v.mean()) / v.std(ddof=1))
    lv = {(r.column_name, r.level): r.position for r in fe.levels(small, ["g"]).collect()}
    assert lv == {("g", "a"): 1, ("g", "b"): 2, ("g", "c"): 3}
    it = fe.interactions(small, [("x", "y")], {"x": 2}).filter("id = 2").collect()[0]
    assert it["x:y"] == 10.0 and it["x^2"] == 4.0


def test_splits_and_samples(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "k")
    s = fe.split(df, ["k"], 0.7, seed=3, exact=True)
    assert s.filter("split = 'train'").count() == math.ceil(0.7 * 1001)
    s2 = fe.split(df.repartition(7), ["k"], 0.7, seed=3, exact=True)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, s2.collect()))
    g = df.withColumn("g", F.col("k") % 3)
    assert {r["count"] for r in fe.sample_n(g, 10, ["k"], ["g"]).groupBy("g").count().collect()} == {10}


def test_panel_and_sets(spark):
    p = spark.createDataFrame([("e1", 1, 1.0), ("e1", 2, 4.0), ("e1", 3, 9.0), ("e2", 1, 2.0), ("e2", 5, 2.5)], "e string, t int, v double")
    d = sorted((r.e, r.t, r.v) for r in tb.panel_diff(p, "e", ["t"], ["v"]).collect())
    assert d == [("e1", 2, 3.0), ("e1", 3, 5.0), ("e2", 5, 0.5)]
    m = {(r.e, r.t): r.v for r in tb.panel_demean(p, "e", ["v"]).collect()}
    assert m[("e1", 1)] == pytest.approx(1 - 14 / 3) and m[("e2", 5)] == pytest.approx(0.25)
    items = spark.createDataFrame([(1,), (2,), (2,), (3,)], "i int")
    seen = spark.createDataFrame([(2,)], "i int")
    assert sorted(r.i for r in tb.exclude_seen(items, seen, ["i"]).collect()) == [1, 3]
    assert sorted(r.i for r in tb.present_in(items, seen, ["i"]).collect()) == [2, 2]
    re_ = tb.reindex(spark.createDataFrame([("x", 1.0)], "k string, v double"), "k", ["y", "x"]).orderBy("position").collect()
    assert [(r.k, r.v) for r in re_] == [("y", None), ("x", 1.0)]
    long = tb.to_long(spark.createDataFrame([(1, 2, 3)], "id int, a int, b int"), ["id"], ["a", "b"]).collect()
    assert sorted((r.variable, r.value) for r in long) == [("a", 2), ("b", 3)]


def test_histogram_box_trend(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 5, 10, 11, 20, 100]], "x double")
    h = {r.bin: r.n for r in tb.histogram(df, "x", 10.0, right=True).collect()}
    assert h == {-1: 1, 0: 2, 1: 2, 9: 1}
    b = tb.box_stats(df, "x").collect()[0]
    assert b.q1 == pytest.approx(6.25) and b.upper_whisker == 20.0 and b.n_outliers == 1
    t = tb.trend_by(spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double"), "x", "y").collect()[0]
    assert t.slope == pytest.approx(2.0) and t.intercept == pytest.approx(1.0)


def test_evaluation_helpers(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0)], "y int, p int")
    cm = {(r.actual, r.predicted): r.n for r in ev.confusion_matrix(df, "y", "p").collect()}
    assert cm == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    probs = spark.createDataFrame([(1, [0.1, 0.7, 0.2]), (2, [0.5, 0.5, 0.0])], "id long, probs array<double>")
    best, long = ev.decode_classes(probs, "probs", ["a", "b", "c"], "id")
    assert sorted((r.id, r.label) for r in best.collect()) == [(1, "b"), (2, "a")]
    assert long.count() == 6
    logs = spark.createDataFrame([("r", e, v) for e, v in enumerate([5.0, 4.0, 3.0, 3.5, 3.2, 3.1, 3.3], start=1)], "run string, epoch int, val_loss double")
    lc = ev.learning_curves(logs, patience=3).collect()[0]
    assert lc.best_epoch == 3 and lc.stop_epoch == 6
    stat, p = ev.likelihood_ratio(-10.0, -12.0, 2)
    assert stat == 4.0 and p == pytest.approx(math.exp(-2.0))


def test_file_manifest_and_export(spark, tmp_path):
    for split in ["train", "test"]:
        for label in ["happy", "sad"]:
            d = tmp_path / "images" / split / label
            d.mkdir(parents=True)
            for i in range(2 if label == "happy" else 1):
                (d / f"{i}.jpg").write_bytes(b"\x00" * (i + 1))
    manifest, counts = files.file_manifest(spark, str(tmp_path / "images"))
    assert {(r.split, r.label): r.n_files for r in counts.collect()} == {("train", "happy"): 2, ("train", "sad"): 1, ("test", "happy"): 2, ("test", "sad"): 1}
    # A made-up export with a byte-order mark, CRLF endings and a quoted comma.
    p = tmp_path / "loc.csv"
    p.write_bytes("﻿name,location,n\r\nA,\"x,y\",1\r\nB, ,2\r\n".encode("utf-8"))
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    schema = StructType([StructField("name", StringType()), StructField("location", StringType()), StructField("n", IntegerType())])
    got = files.read_export(spark, str(p), schema, 1, 2).collect()
    assert [(r.name, r.location) for r in got] == [("A", "x,y"), ("B", None)]


def test_assemble_and_catalog(spark, tmp_path):
    pages = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 1, None)], "doc_id long, page int, text string")
    got = {r.doc_id: r.text for r in files.assemble_documents(pages, "doc_id", "page", "text").collect()}
    assert got == {1: "ab", 2: ""}
    names = files.create_tables(spark, "quarry_test_db", str(tmp_path / "db"), {"pages": pages})
    assert spark.table(names[0]).count() == 3
    files.register_views({"pages_view": pages})
    assert spark.sql("SELECT count(*) FROM pages_view").collect()[0][0] == 3
