"""Rules for missing values and for the work of model jobs, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tambo.operators import archive as A
from tambo.operators import forecasting as FC
from tambo.operators import reports as R
from tambo.plans import ingest as I
from tambo.plans import modelling as M

from .conftest import data


def months(n, start=2015):
    return [dt.date(start + i // 12, i % 12 + 1, 1) for i in range(n)]


def wave(i):
    return 1000.0 + 5 * i + 100 * ((i % 12) - 6)


@pytest.fixture(scope="module")
def two_series(spark):
    """A complete company and one whose history has an unknown month."""
    rows = [(c, p, None if c == "B" and i == 9 else wave(i)) for c in "AB" for i, p in enumerate(months(96))]
    return spark.createDataFrame(rows, "company_code string, period date, volume double")


def test_cells_without_a_month_stay(spark):
    base = data("odd")
    assert I.volume_cells_long(spark, base).where("period is null").count() > 0
    assert I.price_cells_long(spark, base).where("period is null").count() > 0


def test_merge_is_repeatable_with_cells_without_a_month(spark):
    schema = "company_code string, region int, period date, volume double, area_name string, area_code int, price double"
    stored = spark.createDataFrame([("A", 1, dt.date(2020, 1, 1), 1.0, "x", 5, None)] * 2, schema)
    new = spark.createDataFrame([("A", 1, None, 2.0, "x", 5, None), ("A", 1, dt.date(2020, 2, 1), 3.0, "x", 5, None)], schema)
    once = R.merge_facts(stored, new)
    assert once.count() == 4
    assert R.merge_facts(once, new).count() == 4


def test_accuracy_needs_two_pairs(spark):
    rows = [("A", "one", dt.date(2020, 1, 1), 10.0, 8.0)] + [("A", "two", p, 10.0 + i, 8.0) for i, p in enumerate(months(3))]
    errors = spark.createDataFrame(rows, "company_code string, run_name string, period date, volume double, monthly_forecast double")
    got = {r.run_name: r for r in A.accuracy(errors.withColumn("run_ts", F.lit(0))).collect()}
    assert got["one"].n == 1 and all(got["one"][c] is None for c in ("mae", "rmse", "mape_pct", "smape_pct", "mase", "rsq"))
    assert got["two"].mae == pytest.approx(3.0)


def test_series_without_a_model_have_only_a_status(two_series):
    smooth = {r.company_code: r for r in FC.holt_winters(two_series, ["company_code"]).collect()}
    assert smooth["A"].status == "ok" and smooth["A"].n_train == 84
    assert smooth["B"].status != "ok" and smooth["B"].n_train is None
    series = two_series.withColumn("daily_volume", F.col("volume") / 30).withColumn("price", F.lit(1.0))
    for row in M.fit_models(series).collect():
        known = [row[c] is not None for c in ("n_train", "trained_from", "trained_through", "params")]
        assert known == [row.company_code == "A"] * 4


def grouped_steps(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FlatMapGroupsInPandas")


def test_every_model_is_fitted_once(two_series):
    assert grouped_steps(FC.holt_winters_search(two_series, ["company_code"])) == 1
    series = two_series.withColumn("daily_volume", F.col("volume") / 30).withColumn("price", F.lit(1.0))
    predictions = FC.forecast_boosted(M.fit_models(series), M._future(series, M.KEYS), M.KEYS)
    assert grouped_steps(M.side_by_side(predictions, M.KEYS)) == 2


def test_national_run(spark, tmp_path):
    base, archive = data("sf0.01"), str(tmp_path / "national")
    rows = M.national_forecast_run(spark, base, archive_path=archive).collect()
    facts = spark.read.parquet(f"{base}/monthly_facts.parquet").where("period <= '2023-06-30' and volume is not null")
    last = facts.groupBy("period").agg(F.sum("volume").alias("v")).orderBy(F.desc("period")).limit(12).agg(F.sum("v")).first()[0]
    assert len(rows) == 13
    rows.sort()
    assert sum(r.monthly_forecast for r in rows[:12]) == pytest.approx(last, rel=1 / 3)
    M.national_forecast_run(spark, base, archive_path=archive)
    assert spark.read.parquet(archive).count() == 26
