"""Delivery jobs against SQL, brute-force Python and tolerance checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tambo.functions.quantiles import exact_percentiles
from tambo.operators import deliveries as D
from tambo.plans import deliveries as P
from tambo.sources import weekly as W

from .conftest import assert_same, data, duck

CASES = [
    (P.delivery_validation, P.DELIVERY_VALIDATION_SQL),
    (P.weekly_rollup, P.WEEKLY_ROLLUP_SQL),
    (P.delivery_monthly_facts, P.DELIVERY_MONTHLY_FACTS_SQL),
    (P.producer_monthly_series, P.PRODUCER_MONTHLY_SERIES_SQL),
    (P.event_week_impact, P.EVENT_WEEK_IMPACT_SQL),
    (P.producer_churn, P.PRODUCER_CHURN_SQL),
    (P.top_companies_by_month, P.TOP_COMPANIES_BY_MONTH_SQL),
    (P.late_arrivals, P.LATE_ARRIVALS_SQL),
    (P.area_price_spread, P.AREA_PRICE_SPREAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, sf):
    base = data(sf)
    assert_same(job(spark, base), duck(base, sql))


def test_latest_record_rules(spark):
    # Invented pickups: an exact copy, a revision, and a tie broken by litres with a null.
    t0, t1 = dt.datetime(2020, 1, 1, 8), dt.datetime(2020, 1, 3, 8)
    rows = [
        (1, "A", 10, 3, dt.date(2020, 1, 1), t0, 5.0),
        (1, "A", 10, 3, dt.date(2020, 1, 1), t0, 5.0),
        (1, "A", 10, 3, dt.date(2020, 1, 1), t1, 7.0),
        (2, "A", 11, 3, dt.date(2020, 1, 1), t0, None),
        (2, "A", 11, 3, dt.date(2020, 1, 1), t0, 4.0),
    ]
    df = spark.createDataFrame(rows, "delivery_id long, company_code string, producer_id long, area_code int, collected_on date, recorded_at timestamp_ntz, litres double")
    for c in ["fat_pct", "price_per_litre"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    df = df.withColumn("channel", F.lit("ruta")).withColumn("remark", F.lit(None).cast("string"))
    out = {r["delivery_id"]: r["litres"] for r in D.latest_records(df).collect()}
    assert out == {1: 7.0, 2: 4.0}


def test_exact_percentiles_with_hot_key(spark):
    rng = np.random.default_rng(7)
    vals = [("hot", float(v)) for v in rng.exponential(10, 5000)] + [("x", float(v)) for v in rng.normal(0, 1, 37)] + [("one", 3.5)]
    df = spark.createDataFrame(vals, "k string, v double").repartition(7)
    got = {r["k"]: (r["p50"], r["p95"]) for r in exact_percentiles(df, ["k"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for k in ["hot", "x", "one"]:
        xs = np.array([v for kk, v in vals if kk == k])
        assert got[k][0] == pytest.approx(np.quantile(xs, 0.5), rel=1e-12)
        assert got[k][1] == pytest.approx(np.quantile(xs, 0.95), rel=1e-12)


def test_approx_distinct_within_tolerance(spark, sf01):
    approx = P.approx_distinct_producers(spark, sf01)
    exact = P.raw(spark, sf01).groupBy("company_code", F.trunc("collected_on", "month").alias("period")).agg(
        F.countDistinct("producer_id").alias("exact"))
    rows = approx.join(exact, ["company_code", "period"]).collect()
    errs = [abs(r["producers"] - r["exact"]) / max(r["exact"], 1) for r in rows]
    assert np.mean([e <= 0.05 for e in errs]) >= 0.95 and max(errs) <= 0.15


def test_approx_quantiles_rank_bound(spark, sf01):
    got = {r["company_code"]: r for r in P.approx_litres_quantiles(spark, sf01).collect()}
    pdf = P.raw(spark, sf01).where("litres is not null").select("company_code", "litres").toPandas()
    for code, g in pdf.groupby("company_code"):
        xs = np.sort(g["litres"].to_numpy())
        n = len(xs)
        assert got[code]["n"] == n
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            ranks = np.nonzero(xs == got[code][name])[0] + 1
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def _parse(line: str):
    line = line.removeprefix("\ufeff").removesuffix("\r")
    if line == "" or line.startswith("semana;"):
        return "skip"
    f = line.split(";")
    if len(f) != 7:
        return None

    def date(s):
        for fmt in ("%Y-%m-%d", "%d/%m/%Y"):
            try:
                if (fmt == "%Y-%m-%d" and len(s) == 10 and s[4] == "-") or (fmt == "%d/%m/%Y" and len(s) == 10 and s[2] == "/"):
                    return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
        return None

    v = f[2].replace(".", "")
    try:
        out = (date(f[0]), f[1], int(v) if v.isdigit() else None, date(f[3]), date(f[4]), int(f[5]), int(f[6]))
    except ValueError:
        return None
    return None if any(x is None for x in out) else out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_weekly_scan_matches_python(spark, sf):
    lines = spark.read.parquet(data(sf) + "/weekly_files.parquet")
    expected, bad = {}, set()
    for r in lines.collect():
        p = _parse(r["line"])
        if p == "skip":
            continue
        if p is None:
            bad.add((r["file_name"], r["line_no"]))
        else:
            expected[(r["file_name"], r["line_no"])] = p
    got = {(r["file_name"], r["line_no"]): (r["week"], r["company"], r["volume"], r["first_date"], r["last_date"], r["producers"], r["event_flag"])
           for r in W.weekly_rows(lines).collect()}
    assert got == expected
    assert {(r["file_name"], r["line_no"]) for r in W.weekly_quarantine(lines).collect()} == bad


def test_weekly_text_files_round_trip(spark, tmp_path):
    lines = spark.read.parquet(data("sf0.01") + "/weekly_files.parquet").collect()
    by_file: dict[str, list] = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(text for _, text in sorted(rows)).encode("utf-8"))
    back = W.read_weekly_lines(spark, str(tmp_path))
    got = {(r["file_name"], r["line_no"], r["line"]) for r in back.collect()}
    assert got == {(r["file_name"], r["line_no"], r["line"]) for r in lines}
    assert W.weekly_rows(back).count() == W.weekly_rows(spark.createDataFrame(lines)).count()


def test_validation_counts(spark, sf01):
    raw = P.raw(spark, sf01)
    counts = D.validation_counts(D.validated(raw, P.areas(spark, sf01)))
    n = raw.count()
    distinct = raw.distinct().count()
    ids = raw.select("delivery_id").distinct().count()
    assert counts["rows"] == n and counts["copies"] == n - distinct and counts["revisions"] == distinct - ids
    assert counts["quarantined"] == ids - P.clean(spark, sf01).count()


def test_quarantine_reasons(spark):
    # Made-up pickups: one usable, one without producer, one without litres, one with an unknown area.
    t = dt.datetime(2021, 3, 2, 7)
    base = dict(company_code="A", collected_on=dt.date(2021, 3, 1), recorded_at=t, fat_pct=3.5, price_per_litre=1000.0,
                channel="ruta", remark=None)
    rows = [
        dict(delivery_id=1, producer_id=10, area_code=3, litres=50.0, **base),
        dict(delivery_id=2, producer_id=None, area_code=3, litres=50.0, **base),
        dict(delivery_id=3, producer_id=11, area_code=3, litres=None, **base),
        dict(delivery_id=4, producer_id=12, area_code=99, litres=-5.0, **base),
        dict(delivery_id=5, producer_id=13, area_code=None, litres=5.0, **base),
    ]
    from tambo.sources.tables import DELIVERIES

    df = spark.createDataFrame([tuple(r[f.name] for f in DELIVERIES.fields) for r in rows], DELIVERIES)
    areas = spark.createDataFrame([(3, "ALFA", "Alfa", "Alfa")], "area_code int, volume_label string, price_label string, area_name string")
    got = {r["delivery_id"]: r["reason"] for r in D.with_reason(D.latest_records(df), areas).collect()}
    assert got == {1: None, 2: "null_producer", 3: "null_litres", 4: "unknown_area", 5: "unknown_area"}


def test_weekly_line_rules(spark):
    # Made-up lines in the weekly file layout, with the quirks the parser must handle.
    lines = [
        ("semanal/entrenamiento_X.txt", 1, "\ufeffsemana;empresa;total_litros;min_fecha;max_fecha;cant_prod;dummy_paro\r"),
        ("semanal/entrenamiento_X.txt", 2, "2021-01-04;X;1.352.767;2021-01-04;2021-01-10;507;0\r"),
        ("semanal/entrenamiento_X.txt", 3, "11/01/2021;X;1300456;11/01/2021;17/01/2021;515;1"),
        ("semanal/entrenamiento_X.txt", 4, "2021-01-18;X;1399865;2021-01-18;507;0"),
        ("semanal/entrenamiento_X.txt", 5, "2021-02-30;X;1;2021-01-18;2021-01-24;507;0"),
        ("semanal/entrenamiento_X.txt", 6, ""),
        ("semanal/validacion_X.txt", 1, "2021-01-25;X;12a;2021-01-25;2021-01-31;500;0"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    ok = {(r["file_name"], r["line_no"]): r for r in W.weekly_rows(df).collect()}
    assert set(ok) == {("semanal/entrenamiento_X.txt", 2), ("semanal/entrenamiento_X.txt", 3)}
    assert ok[("semanal/entrenamiento_X.txt", 2)]["volume"] == 1352767
    assert ok[("semanal/entrenamiento_X.txt", 3)]["week"] == dt.date(2021, 1, 11)
    assert ok[("semanal/entrenamiento_X.txt", 3)]["split"] == "train"
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in W.weekly_quarantine(df).collect()}
    assert bad == {("semanal/entrenamiento_X.txt", 4): "field_count", ("semanal/entrenamiento_X.txt", 5): "bad_field",
                   ("semanal/validacion_X.txt", 1): "bad_field"}
