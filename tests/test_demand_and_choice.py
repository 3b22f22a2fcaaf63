"""Price elasticities, forecasts, predicted fares and binary models against SQL, held-out rows and numerical derivatives."""

import math
import os

import numpy as np
import pytest
from quarry.plans import flights, marketing, retail_models
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_elasticity_matches_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_matches_sql(retail_models.product_price_elasticity(spark, folder), retail_models.PRODUCT_PRICE_ELASTICITY_SQL, folder)


def test_forecast_is_no_worse_than_the_mean(spark, sf01, tmp_path):
    found = retail_models.sales_forecast(spark, sf01, output_dir=str(tmp_path))
    series = spark.read.parquet(str(tmp_path / "series")).count()
    assert found.count() == 28 * series == found.select("product_identifier", "outlet", "date").distinct().count()
    assert found.where("forecast IS NULL OR forecast < 0").count() == 0
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report.n >= 1000 and report.rmse <= 1.02 * report.rmse_of_mean


def test_predicted_fares_hold_on_unseen_fares(spark, sf01, tmp_path):
    found = flights.fare_price_predictor(spark, sf01, output_dir=str(tmp_path))
    assert found.count() == flights.fares(spark, sf01).count()
    assert found.where("predicted_price IS NULL OR isnan(predicted_price)").count() == 0
    assert spark.read.parquet(str(tmp_path / "report")).first().r2 >= 0.9


def test_levels_with_one_outcome_are_dropped_in_turn(spark):
    # Level c has no complaint; without its rows, level y has complaints only.
    rows = [("a", "x", 0), ("a", "x", 1), ("b", "x", 0), ("b", "x", 1), ("c", "y", 0), ("a", "y", 1), ("b", "y", 1)]
    df = spark.createDataFrame(rows, "f string, g string, label int")
    assert marketing.varying_levels(df, "label", ["f", "g"]) == [["a", "b"], ["x"]]


def test_demographic_effects_solve_the_likelihood_equations(spark, sf01):
    rows = marketing.complain_demographic_effects(spark, sf01).collect()
    for link in {r.link for r in rows}:
        found = {r.term: r for r in rows if r.link == link}
        first = found["(Intercept)"]
        assert first.ape is None and math.isclose(first.aic, 2 * len(found) - 2 * first.loglik)
        if link == "logit":
            data = marketing.prepared(spark, sf01).select("Complain", *marketing.DEMOGRAPHICS, *marketing.DEMOGRAPHIC_LEVELS).dropna()
            levels = marketing.varying_levels(data, "Complain", marketing.DEMOGRAPHIC_LEVELS)
            data = data.toPandas()
            for factor, kept in zip(marketing.DEMOGRAPHIC_LEVELS, levels):
                data = data[data[factor].isin(kept)]
            columns = [np.ones(len(data))] + [
                (data[t.split("=")[0]] == t.split("=")[1]).to_numpy(float) if "=" in t else data[t].to_numpy(float) for t in list(found)[1:]]
            design = np.column_stack(columns)
            probability = 1 / (1 + np.exp(-design @ np.array([r.estimate for r in found.values()])))
            score = design.T @ (data["Complain"].to_numpy(float) - probability)
            assert first.n == len(data) and np.all(np.abs(score) / np.abs(design).max(axis=0) < 1e-4)
