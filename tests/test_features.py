"""Feature, grid and holdout-evaluation jobs against SQL and known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tambo.operators import evaluation as E
from tambo.plans import features as P

from .conftest import assert_same, data, duck

CASES = [
    (P.fourier_features, P.FOURIER_FEATURES_SQL),
    (P.feature_recipe, P.FEATURE_RECIPE_SQL),
    (P.feature_correlation, P.FEATURE_CORRELATION_SQL),
    (P.correlation_screen, P.CORRELATION_SCREEN_SQL),
    (P.parameter_grid, P.PARAMETER_GRID_SQL),
    (P.calibrate, P.CALIBRATE_SQL),
    (P.holdout_forecast, P.HOLDOUT_FORECAST_SQL),
    (P.holdout_error_pct, P.HOLDOUT_ERROR_PCT_SQL),
    (P.holdout_scores, P.HOLDOUT_SCORES_SQL),
    (P.best_model, P.BEST_MODEL_SQL),
    (P.naive_backtest, P.NAIVE_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, sf):
    base = data(sf)
    assert_same(job(spark, base), duck(base, sql), rel=1e-6)


def test_grid_order(spark):
    grid = P.X.parameter_grid(spark.createDataFrame([("A",)], "company_code string")).orderBy("candidate_id").collect()
    assert len(grid) == 24
    assert (grid[0]["trend"], grid[0]["damped"], grid[0]["seasonal"], grid[0]["seasonal_periods"]) == ("add", True, "add", 4)
    assert grid[1]["seasonal_periods"] == 6
    assert (grid[23]["trend"], grid[23]["damped"], grid[23]["seasonal"], grid[23]["seasonal_periods"]) == ("mul", False, "mul", 12)


def test_best_model_nulls_last(spark):
    scores = spark.createDataFrame([("A", 0, 0.3), ("A", 1, 0.1), ("A", 2, 0.1), ("A", 3, None), ("B", 0, None), ("B", 1, None)],
                                   "company_code string, candidate_id int, mape double")
    out = {r["company_code"]: (r["candidate_id"], r["mape"]) for r in E.best_model(scores, ["company_code"]).collect()}
    assert out == {"A": (1, 0.1), "B": (0, None)}


def test_scores_known_answer(spark):
    rows = [("A", dt.date(2020, 1, 1), 100.0, 110.0), ("A", dt.date(2020, 2, 1), 110.0, 105.0),
            ("A", dt.date(2020, 3, 1), 120.0, 120.0), ("A", dt.date(2020, 4, 1), 130.0, 117.0)]
    preds = spark.createDataFrame(rows, "company_code string, period date, actual double, prediction double").withColumn("candidate_id", P.E.F.lit(0))
    r = E.score(preds, ["company_code"]).first()
    assert r["rmse"] == pytest.approx(8.573214, abs=1e-6)
    assert r["rmspe"] == pytest.approx(0.074273, abs=1e-6)
    assert r["mape"] == pytest.approx(0.06136364, abs=1e-7)
