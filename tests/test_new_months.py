"""Forecasts of many series, medians by narrowing, producer sketches and suggested areas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tambo.functions.quantiles import exact_medians
from tambo.operators import forecasting as FC
from tambo.operators import reports as R
from tambo.operators import weekly as W
from tambo.plans import archive as A
from tambo.plans import deliveries as D
from tambo.plans import ingest as I

from .conftest import assert_same, data, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(D.litres_unit_errors, D.LITRES_UNIT_ERRORS_SQL), (I.crosswalk_suggestions, I.CROSSWALK_SUGGESTIONS_SQL),
                                     (A.forecast_bands, A.FORECAST_BANDS_SQL)], ids=["litres", "areas", "bands"])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, data(sf)), duck(data(sf), sql))


def test_medians_by_narrowing(spark):
    rng = np.random.default_rng(1)
    groups = {1: rng.lognormal(size=4001), 2: np.repeat(7.5, 900), 3: np.append(rng.normal(size=600), 1e12), 4: [1.0, 3.0], 5: [-2.0],
              6: np.append(np.zeros(300), np.ones(300)), 7: rng.normal(size=800)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [(5, None), (8, None)]
    found = exact_medians(spark.createDataFrame(rows, "k int, v double"), "k", "v", few=5, buckets=4)
    assert {r.k: r["median"] for r in found.collect()} == pytest.approx({k: np.median(v) for k, v in groups.items()}, rel=1e-12)


def month(i):
    return dt.date(2019 + i // 12, i % 12 + 1, 1)


def test_forecast_many_series(spark):
    rows = [(1, month(i), 500.0) for i in range(30) if i not in (3, 4)] + [(2, month(i), 1.0) for i in range(23)] + [(3, month(i), 80.0) for i in range(40)]
    series = spark.createDataFrame(rows, "id long, period date, litres double")
    found = {(r.id, r.period): r for r in FC.forecast_many(series, "id", "litres", 13).collect()}
    assert len(found) == 39 and {r.status for (i, _), r in found.items() if i == 2} == {"too_short"}
    assert all(found[3, month(40 + k)].forecast == pytest.approx(80, rel=0.05) for k in range(13))
    alone = FC.forecast_many(series.where("id = 1"), "id", "litres", 13).collect()
    assert all(found[1, r.period].forecast == pytest.approx(r.forecast, rel=1e-9) for r in alone)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_weekly_forecast_beats_the_last_volume(spark, sf):
    rows = D.weekly_file_scan(spark, data(sf))
    best, weeks = W.forecast_weeks(rows).toPandas(), rows.toPandas()
    last = weeks[weeks.split == "train"].sort_values(["week", "volume"]).groupby("company").volume.last()
    naive = (best.company.map(last) / best.actual - 1).abs().mean()
    assert len(best) > 20 and best.rel_error.abs().mean() < 0.5 * naive
    hidden = W.forecast_weeks(rows.withColumn("volume", F.when(F.col("split") == "test", 5).otherwise(F.col("volume")))).toPandas()
    key = ["company", "week"]
    pd.testing.assert_series_equal(best.sort_values(key).forecast, hidden.sort_values(key).forecast, check_index=False)


def test_producer_reach_is_near_the_exact_count(spark):
    found = D.producer_reach(spark, data("sf0.1")).toPandas()
    rows = pd.read_parquet(data("sf0.1") + "/deliveries.parquet", columns=["company_code", "producer_id", "collected_on"])
    rows["m"] = pd.to_datetime(rows.collected_on).dt.to_period("M")
    pairs = rows.drop_duplicates(["company_code", "producer_id", "m"])
    off = []
    for r in found.sample(120, random_state=1).itertuples():
        end = pd.Period(r.period, "M")
        mine = pairs[(pairs.m <= end) & (pairs.m > end - r.months)]
        exact = (mine if r.company_code is None else mine[mine.company_code == r.company_code]).producer_id.nunique()
        off.append(abs(r.producers - exact) / max(exact, 1))
    assert np.mean(np.array(off) <= 0.05) >= 0.95 and max(off) < 0.15
    assert not found.duplicated(["company_code", "period", "months"]).any()


def test_late_deliveries_renew_one_month(spark, tmp_path):
    path = str(tmp_path / "summaries")
    D.renew_producer_summaries(spark, data("sf0.01"), path)
    files = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "summaries").glob("period=*/*.parquet")}
    D.renew_producer_summaries(spark, data("sf0.01"), path, [dt.date(2022, 5, 1)])
    kept = {str(p) for p in (tmp_path / "summaries").glob("period=*/*.parquet")} & set(files)
    assert {p.split("period=")[1][:10] for p in set(files) - kept} == {"2022-05-01"}


def test_spellings_ignore_accents_and_spaces(spark):
    areas = spark.createDataFrame([(1, "NARINO", "Nariño", "Nariño"), (2, "CESAR", None, "Cesar")], "area_code int, volume_label string, price_label string, area_name string")
    labels = [("volume", " narĩño ", 1), ("price", "Çesár ", 2), ("price", "Çesár ", 3), ("price", None, 3), ("volume", "cezar x", 1)]
    found = R.suggest_areas(spark.createDataFrame(labels, "kind string, label string, cells long"), areas).collect()
    assert {(r.label, r.area_code, r.distance, r.files, r.cells) for r in found} == {
        (" narĩño ", 1, 0, 1, 1), ("Çesár ", 2, 0, 2, 5), ("cezar x", 2, 3, 1, 1)}
