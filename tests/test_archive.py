"""Forecast archive and report jobs against their SQL statements and fixtures."""

from __future__ import annotations

import datetime as dt

import pytest

from tambo.operators import archive as A
from tambo.plans import archive as P
from tambo.session import new_work_dir
from tambo.sources import store
from tambo.sources.tables import FORECAST_ARCHIVE

from .conftest import assert_same, data, duck

CASES = [
    (P.forecast_consolidated, P.FORECAST_CONSOLIDATED_SQL),
    (P.forecast_report, P.FORECAST_REPORT_SQL),
    (P.run_extent, P.RUN_EXTENT_SQL),
    (P.relabel_run, P.RELABEL_RUN_SQL),
    (P.run_audit, P.RUN_AUDIT_SQL),
    (P.select_run, P.SELECT_RUN_SQL),
    (P.delete_run, P.DELETE_RUN_SQL),
    (P.delete_date_range, P.DELETE_DATE_RANGE_SQL),
    (P.target_consistency, P.TARGET_CONSISTENCY_SQL),
    (P.forecast_error_by_horizon, P.FORECAST_ERROR_BY_HORIZON_SQL),
    (P.accuracy_table, P.ACCURACY_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, sf):
    base = data(sf)
    assert_same(job(spark, base), duck(base, sql))


def test_relabel_first_occurrence_only(spark):
    names = ["Pronostico datos 2022-08 (Pronostico datos revisados)", "pronostico datos 2023-05", "Otro"]
    df = spark.createDataFrame([(n,) for n in names], "run_name string")
    out = {r["run_name"]: r["label"] for r in A.relabel_runs(df).collect()}
    assert out[names[0]] == "Pronóstico 2022-08 (Pronostico datos revisados)"
    assert out[names[1]] == names[1] and out["Otro"] == "Otro"


def test_percent_labels(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(0.10,), (-0.055,), (None,), (0.0,), (0.12345,)], "r double")
    got = [r[0] for r in df.select(A.percent_label(F.col("r"))).collect()]
    # 100 * 0.12345 prints as 12.345, a decimal tie, which half-even rounds to 12.34
    assert got == ["10%", "-5.5%", None, "0%", "12.34%"]


def test_export_round_trip(spark, sf01):
    out = new_work_dir(spark, "export-test")
    cons = P.forecast_consolidated(spark, sf01)
    store.export_csv(cons, out)
    raw = open([p for p in __import__("glob").glob(out + "/part-*")][0], encoding="utf-8").read()
    assert raw.startswith("\ufeffcompany_code;period;avg_price;volume;daily_volume;run_name\n")
    lines = [r["line"] for r in store.read_lines(spark, out).collect()]
    assert lines[0] == "company_code;period;avg_price;volume;daily_volume;run_name"
    assert len(lines) == cons.count() + 1
    # every numeric field reads back to the stored double
    src = {(r["company_code"], r["period"].isoformat(), r["run_name"], r["volume"]) for r in cons.collect()}
    back = set()
    for ln in lines[1:]:
        c, p, _, v, _, n = ln.split(";")
        assert "E" not in v and "e" not in v
        back.add((c, p, n, float(v.replace(",", ".")) if v else None))
    assert back == src


def test_export_quotes_and_nulls(spark):
    df = spark.createDataFrame([("a;b", None, 1234567890123.5), ('say "x"', 2.0, 0.001)], "t string, x double, y double")
    lines = [r["line"] for r in store.csv_lines(df).collect()]
    assert lines == ['"a;b";;1234567890123,5', '"say ""x""";2;0,001']


def test_delete_survives_reread(spark, sf01):
    df = P.delete_run(spark, sf01)
    assert df.where("run_name = 'Pronostico datos 2023-01'").count() == 0
    facts = P.delete_date_range(spark, sf01)
    assert facts.where("period between date'2023-03-01' and date'2023-04-30'").count() == 0
    assert facts.count() == spark.read.parquet(sf01 + "/monthly_facts.parquet").where(
        "not coalesce(period between date'2023-03-01' and date'2023-04-30', false)").count()


def test_select_run_with_ts(spark, sf01):
    arch = P.archive(spark, sf01)
    ts = arch.where("run_name = 'Pronostico datos 2023-01'").agg({"run_ts": "min"}).first()[0]
    rows = P.select_run(spark, sf01, ts=ts)
    assert rows.count() > 0 and rows.where(f"run_ts <> timestamp_ntz'{ts}'").count() == 0
    assert isinstance(ts, dt.datetime)


def test_missing_months_keep_the_horizon_of_later_ones(spark):
    months = [dt.date(2023, m, 1) for m in range(1, 5)]
    ts = dt.datetime(2023, 1, 5)
    runs = [("A", p, None if p.month == 2 else 110.0, 1.0, "r", ts) for p in months]
    archive = spark.createDataFrame(runs, FORECAST_ARCHIVE)
    actuals = spark.createDataFrame([("A", p, 100.0, None, 3.0) for p in months if p.month != 3],
                                    "company_code string, period date, volume double, avg_price double, daily_volume double")
    assert {r.horizon: r.pairs for r in A.error_by_horizon(actuals, archive).collect()} == {1: 1, 4: 1}
