"""Model kernels and grouped model jobs: planted patterns, determinism, row counts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tambo.operators import forecasting as FC
from tambo.plans import modelling as P
from tambo.session import new_work_dir
from tambo.sources import store

from .conftest import data


def months(n, start=dt.date(2010, 1, 1)):
    return [dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1) for i in range(n)]


def planted(n=96, seed=0):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 1000 + 5 * t + 80 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 5, n)


def _frame(spark, series):
    rows = [(k, p, float(v)) for k, vals in series.items() for p, v in zip(months(len(vals)), vals)]
    return spark.createDataFrame(rows, "company_code string, period date, volume double").withColumn(
        "daily_volume", F.col("volume") / F.dayofmonth(F.last_day("period"))
    ).withColumn("avg_price", F.lit(None).cast("double"))


def test_grouped_fits_isolate_bad_series(spark):
    good = list(planted(60, 3))
    df = _frame(spark, {"GOOD": good, "SHORT": good[:10], "FLAT": [5.0] * 60})
    models = {(r["company_code"], r["target"]): r for r in P.fit_models(df, ["company_code"], 6).collect()}
    assert models[("GOOD", "volume")]["status"] == "ok" and models[("GOOD", "volume")]["params"] is not None
    assert models[("SHORT", "volume")]["status"] == "too_short" and models[("SHORT", "volume")]["params"] is None
    assert models[("FLAT", "daily_volume")]["status"] != "ok"
    assert models[("GOOD", "volume")]["n_train"] == 54
    fut = FC.forecast_boosted(P.fit_models(df, ["company_code"], None), P._future(df, ["company_code"]), ["company_code"])
    counts = {r["company_code"]: r["count"] for r in fut.groupBy("company_code").count().collect()}
    assert counts == {"GOOD": 26, "SHORT": 26, "FLAT": 26}
    assert fut.where("company_code = 'GOOD' and value is null").count() == 0


def test_same_series_alone_or_among_others(spark):
    good = list(planted(60, 5))
    alone = P.fit_models(_frame(spark, {"A": good}), ["company_code"], 6).where("target = 'volume'").first()["params"]
    among = P.fit_models(_frame(spark, {"A": good, "B": list(planted(60, 6))}), ["company_code"], 6)
    assert among.where("company_code = 'A' and target = 'volume'").first()["params"] == alone


def test_forecast_run_appends_copies(spark, sf01):
    path = f"{new_work_dir(spark, 'run-test')}/archive"
    store.write_table(P.read_table(spark, sf01, "forecast_archive"), path)
    before = spark.read.parquet(path).count()
    ts = dt.datetime(2023, 7, 5, 9, 30)
    first = P.forecast_run(spark, sf01, dt.date(2023, 6, 30), ts, path).count()
    assert first > 0 and first % 13 == 0
    second = P.forecast_run(spark, sf01, dt.date(2023, 6, 30), ts, path).count()
    stored = spark.read.parquet(path)
    assert stored.count() == before + first + second
    assert stored.where("run_name = 'Pronostico datos 2023-06'").count() == first + second


def test_backfill_skips_archived_runs(spark, sf01):
    path = f"{new_work_dir(spark, 'backfill-test')}/archive"
    store.write_table(P.read_table(spark, sf01, "forecast_archive"), path)
    cutoffs = [dt.date(2023, 5, 31), dt.date(2023, 6, 30)]
    rows = P.backfill_forecast_runs(spark, sf01, cutoffs, archive_path=path)
    names = {r["run_name"] for r in rows.select("run_name").distinct().collect()}
    archived_may = {r["company_code"] for r in P.read_table(spark, sf01, "forecast_archive").where("run_name = 'Pronostico datos 2023-05'").collect()}
    assert "Pronostico datos 2023-06" in names
    got_may = {r["company_code"] for r in rows.where("run_name = 'Pronostico datos 2023-05'").collect()}
    assert not (got_may & archived_may)
    again = P.backfill_forecast_runs(spark, sf01, cutoffs, archive_path=path)
    assert again.count() == 0


def test_stopped_backfill_keeps_finished_runs(spark, sf01, monkeypatch):
    path = f"{new_work_dir(spark, 'backfill-stop-test')}/archive"
    store.write_table(P.read_table(spark, sf01, "forecast_archive").where("false"), path)
    cutoffs, append = [dt.date(2023, 5, 31), dt.date(2023, 6, 30)], store.append_rows

    def stop_at_the_second(rows, to):
        if rows.where("run_name like '%2023-06'").count():
            raise RuntimeError("stopped")
        append(rows, to)

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(store, "append_rows", stop_at_the_second)
        P.backfill_forecast_runs(spark, sf01, cutoffs, archive_path=path)
    names = lambda df: {r["run_name"] for r in df.select("run_name").distinct().collect()}
    assert names(spark.read.parquet(path)) == {"Pronostico datos 2023-05"}
    assert names(P.backfill_forecast_runs(spark, sf01, cutoffs, archive_path=path)) == {"Pronostico datos 2023-06"}


def test_model_store_kinds(spark, sf01):
    monthly = P.model_store(spark, sf01, "Mensual")
    daily = P.model_store(spark, sf01, "Diario")
    assert {r["target"] for r in monthly.collect()} == {"volume"}
    assert {r["target"] for r in daily.collect()} == {"daily_volume"}


def test_search_has_24_candidates_and_one_choice(spark):
    df = _frame(spark, {"A": list(planted(72, 7)), "NEG": list(planted(72, 8) - 2000)})
    out = FC.holt_winters_search(df, ["company_code"], months(72)[59])
    rows = out.collect()
    assert len(rows) == 48
    assert sum(r["chosen"] for r in rows if r["company_code"] == "A") == 1
    neg_mul = [r for r in rows if r["company_code"] == "NEG" and r["candidate_id"] >= 12]
    assert all(r["status"] == "failed" for r in neg_mul)


@pytest.mark.parametrize("name", ["holt_winters", "auto_sarima", "sarima_forecast", "model_summary", "develop_model", "forecast_horizon"])
def test_queries_run(spark, name):
    df = getattr(P, name)(spark, data("sf0.001"))
    assert df.count() >= 0


def test_holdout_values_do_not_change_the_fit(spark):
    good = list(planted(60, 11))
    changed = good[:54] + [v * 3 for v in good[54:]]
    a = P.fit_models(_frame(spark, {"A": good}), ["company_code"], 6).where("target = 'volume'").first()["params"]
    b = P.fit_models(_frame(spark, {"A": changed}), ["company_code"], 6).where("target = 'volume'").first()["params"]
    assert a == b
