"""Physical plans: relational jobs stay in the JVM, prune, push down and pre-aggregate."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tambo.operators import series as S
from tambo.plans import archive as A
from tambo.plans import deliveries as D
from tambo.plans import features as X
from tambo.plans import ingest as I
from tambo.plans import series as P

from .conftest import data

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_reads_three_columns_with_pushed_range(spark, sf01):
    df = P.company_monthly_series(spark, sf01)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.split("\n") if "FileScan parquet" in line or "Scan parquet" in line][0]
    assert "ReadSchema: struct<company_code:string,period:date,volume:double,price:double>" in scan
    assert "PushedFilters: [IsNotNull(period), GreaterThanOrEqual(period,2010-01-01), LessThanOrEqual(period,2023-06-30)]" in scan


def test_delivery_dedup_aggregates_before_its_shuffle(spark, sf01):
    text = plan(D.delivery_monthly_facts(spark, sf01))
    first_exchange = text.rfind("Exchange hashpartitioning(delivery_id")
    assert first_exchange > 0
    below = text[first_exchange:]
    assert "partial_max" in below
    assert "remark" not in text and "fat_pct" not in text
    assert "BroadcastHashJoin" in text


def test_building_a_job_starts_no_spark_job(spark, sf01):
    sc = spark.sparkContext
    sc.setJobGroup("building", "jobs started while plans are built")
    for job in (I.volume_cells_long, I.price_cells_long, I.crosswalk_rejects, I.report_revisions, I.load_control_totals,
                D.weekly_rollup, D.delivery_monthly_facts, D.event_week_impact):
        job(spark, sf01)
        assert not sc.statusTracker().getJobIdsForGroup("building"), job.__name__
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_load_scans_report_cells_once_per_sheet_and_status(spark, sf01):
    scans = [line for line in plan(I.load_control_totals(spark, sf01)).split("\n") if "FileScan" in line]
    assert sum("report_cells" in line for line in scans) == 4  # two sheets, each with its files' status


facts_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.integers(0, 5),
        st.one_of(st.none(), st.floats(-5, 1e6, allow_nan=False)),
        st.one_of(st.none(), st.floats(0, 5000, allow_nan=False)),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=facts_rows)
def test_rollup_ignores_order_partitioning_and_other_series(spark, rows):
    recs = [(c, dt.date(2020, 1 + m, 1), v, p) for c, m, v, p in rows]
    schema = "company_code string, period date, volume double, price double"
    base = S.rollup_series(spark.createDataFrame(recs, schema), ["company_code"])
    shuffled = S.rollup_series(spark.createDataFrame(list(reversed(recs)), schema).repartition(3), ["company_code"])
    alone = S.rollup_series(spark.createDataFrame([r for r in recs if r[0] == "A"] or recs[:0], schema), ["company_code"])

    def rows_of(df):
        return sorted((r[0], r[1], None if r[2] is None else round(r[2], 6), None if r[3] is None else round(r[3], 6)) for r in df.collect())

    assert rows_of(base) == rows_of(shuffled)
    assert [r for r in rows_of(base) if r[0] == "A"] == rows_of(alone)


def test_second_load_adds_nothing(spark):
    base = data("sf0.01")
    stored = I.facts(spark, base)
    first = I.new_fact_rows(spark, base, "left", stored)
    after = stored.unionByName(first.select(*stored.columns))
    assert I.new_fact_rows(spark, base, "left", after).count() == 0
