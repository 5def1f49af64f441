"""Series rollup and bookkeeping jobs against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tambo.operators import series as S
from tambo.plans import series as P

from .conftest import assert_same, duck

CASES = [
    (P.monthly_series, P.MONTHLY_SERIES_SQL),
    (P.company_monthly_series, P.COMPANY_MONTHLY_SERIES_SQL),
    (P.stack_targets, P.STACK_TARGETS_SQL),
    (P.difference, P.DIFFERENCE_SQL),
    (P.series_tail, P.SERIES_TAIL_SQL),
    (P.series_gaps, P.SERIES_GAPS_SQL),
    (P.series_quality_status, P.SERIES_QUALITY_STATUS_SQL),
    (P.future_frame, P.FUTURE_FRAME_SQL),
    (P.calendar_parts, P.CALENDAR_PARTS_SQL),
    (P.split_last_n, P.SPLIT_LAST_N_SQL),
    (P.split_by_date, P.SPLIT_BY_DATE_SQL),
    (P.split_by_fraction, P.SPLIT_BY_FRACTION_SQL),
    (P.table_profile, P.TABLE_PROFILE_SQL),
    (P.rows_per_period, P.ROWS_PER_PERIOD_SQL),
    (P.high_watermark, P.HIGH_WATERMARK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, sf):
    from .conftest import data

    base = data(sf)
    assert_same(job(spark, base), duck(base, sql))


def test_rollup_null_rules(spark):
    # Invented rows: volumes, a missing price and a missing volume.
    rows = [
        ("A", dt.date(2023, 1, 1), 3100.0, 2000.0),
        ("A", dt.date(2023, 1, 1), 6200.0, 2300.0),
        ("A", dt.date(2023, 2, 1), 2800.0, 2100.0),
        ("A", dt.date(2023, 4, 1), 3000.0, 2400.0),
        ("A", dt.date(2023, 4, 1), 6000.0, None),
        ("A", dt.date(2023, 5, 1), None, 2400.0),
        ("A", dt.date(2023, 6, 1), 0.0, None),
    ]
    df = spark.createDataFrame(rows, "company_code string, period date, volume double, price double")
    out = {r["period"]: r for r in S.rollup_series(df, ["company_code"]).collect()}
    jan = out[dt.date(2023, 1, 1)]
    assert jan["volume"] == 9300.0 and abs(jan["avg_price"] - 2200.0) < 1e-9 and jan["daily_volume"] == 300.0
    assert out[dt.date(2023, 2, 1)]["daily_volume"] == 100.0
    assert out[dt.date(2023, 4, 1)]["avg_price"] is None  # a missing price propagates
    assert out[dt.date(2023, 5, 1)]["volume"] is None
    assert out[dt.date(2023, 6, 1)]["avg_price"] is None  # zero total volume


def test_split_by_fraction_half_even(spark):
    rows = [("A", dt.date(2020, m, 1), float(m)) for m in range(1, 6)]
    df = spark.createDataFrame(rows, "company_code string, period date, volume double")
    out = S.split_by_fraction(df, 0.5).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in out} == {"train": 2, "test": 3}


def test_split_by_date_counts(spark):
    months = [dt.date(2010 + i // 12, i % 12 + 1, 1) for i in range(156)]
    df = spark.createDataFrame([("A", m, 1.0) for m in months], "company_code string, period date, volume double")
    out = S.split_by_date(df, "2021-12-31").groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in out} == {"train": 144, "test": 12}


def test_future_frame_dates(spark):
    df = spark.createDataFrame([("A", dt.date(2023, 7, 1))], "company_code string, period date")
    out = S.future_frame(df, h=13).orderBy("step").collect()
    assert out[0]["period"] == dt.date(2023, 8, 1) and out[-1]["period"] == dt.date(2024, 8, 1)


def test_rollup_plan_prunes_and_pushes(spark, sf01):
    plan = P.company_monthly_series(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "period" in plan
    assert "area_name" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert F is not None
