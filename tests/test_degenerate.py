"""Statistics on input that leaves a divisor at zero, and catalogue lists after many seen items."""

from pyspark.sql import functions as F

from quarry.operators.ranks import auc_from_scores, roc_points
from quarry.operators.stattests import one_way_anova, pearson_test, welch_columns
from quarry.operators.catalog import match_catalog


def test_perfect_correlation_has_p_zero(spark):
    df = spark.range(10).select(F.col("id").cast("double").alias("x"), (-F.col("id") * 2.0).alias("y"))
    row = pearson_test(df, "x", "y").first()
    assert (row.r, row.t, row.p_value) == (-1.0, None, 0.0)


def test_anova_of_one_group_has_no_f(spark):
    rows = one_way_anova(spark.range(5).withColumn("g", F.lit("a")), "id", "g").collect()
    assert [(r.source, r.df, r.f_value) for r in rows] == [("g", 0, None), ("Residuals", 4, None)]


def test_one_class_has_no_auc(spark):
    df = spark.range(5).select(F.lit(1).alias("label"), F.col("id").cast("double").alias("score"))
    assert auc_from_scores(df, "label", "score").first().auc is None
    assert all(r.fpr is None for r in roc_points(df, "label", "score").where("threshold is not null").collect())


def test_small_one_sided_p_values_stay_positive(spark):
    df = spark.createDataFrame([(500, 500, 0.0, 1.0, 1.0, 1.0)], "n_a int, n_b int, mean_a double, mean_b double, var_a double, var_b double")
    assert 0 < df.select(*welch_columns("less")).first().p_value < 1e-30


def test_unseen_items_are_offered_to_the_end_of_the_catalogue(spark):
    items = spark.range(30).withColumnRenamed("id", "item_id")
    items = items.select("item_id", F.array(F.concat(F.lit("t"), "item_id")).alias("terms"))
    docs = spark.createDataFrame([(1, ["other"])], "id bigint, terms array<string>")
    for first in (0, 10, 20, 27, 30):
        seen = spark.range(first).select(F.lit(1).cast("bigint").alias("id"), F.col("id").alias("item_id"))
        found = match_catalog(docs, items, 5, seen=seen).orderBy("rank").collect()
        assert [r.item_id for r in found] == list(range(first, min(first + 5, 30)))
