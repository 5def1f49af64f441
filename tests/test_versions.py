"""Versioned tables: whole at every stop, safe with two writers, and jobs built on them."""

from __future__ import annotations

import datetime as dt

import pytest

from tambo.plans import archive as A
from tambo.plans import ingest as I
from tambo.plans import monthly as M
from tambo.session import new_work_dir
from tambo.sources import store
from tambo.sources.tables import MONTHLY_FACTS, read_table, table_path

from .conftest import assert_same, data, duck


@pytest.fixture()
def numbers(spark):
    path = f"{new_work_dir(spark, 'versions-test')}/numbers"
    store.write_table(spark.range(10), path)
    return path


def ids(spark, path):
    return sorted(r.id for r in store.read_stored(spark, path, spark.range(0).schema).collect())


def test_a_run_is_added_once(spark, numbers):
    for _ in range(2):
        store.append_rows(spark.range(10, 12), numbers, run="a")
    store.append_rows(spark.range(12, 13), numbers, run="b")
    assert ids(spark, numbers) == list(range(13))


def counts(spark, tables):
    return [read_table(spark, tables, name).count() for name in ("monthly_facts", "forecast_archive")]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_monthly_update_against_sql(spark, sf):
    base = data(sf)
    tables = M.table_copies(spark, base, "monthly-test", "monthly_facts", "forecast_archive")
    before = counts(spark, tables)
    assert_same(M.monthly_update(spark, base, tables), duck(base, M.MONTHLY_UPDATE_SQL))
    after = counts(spark, tables)
    assert after[0] - before[0] == len(duck(base, I.INGEST_REPORTS_SQL)) > 0
    assert (after[1] > before[1]) == (sf == "sf0.01")  # no odd series can be forecast
    assert M.monthly_update(spark, base, tables).count() == 0 and counts(spark, tables) == after
    last = read_table(spark, tables, "monthly_facts").agg({"period": "max"}).first()[0]
    assert spark.read.parquet(f"{tables}/monthly_update/report/errors").agg({"period": "max"}).first()[0] == last


@pytest.mark.parametrize("place", [("append_rows", 0), ("append_rows", 1), ("write_table", 5), ("write_table", 7)])
def test_stopped_monthly_update_goes_on(spark, sf01, monkeypatch, place):
    tables = M.table_copies(spark, sf01, "monthly-stop-test", "monthly_facts", "forecast_archive")
    name, calls = place[0], []
    real = getattr(store, name)

    def stop(*args, **kwargs):
        calls.append(1)
        if len(calls) == place[1] + 1:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    before = counts(spark, tables)
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(store, name, stop)
        M.monthly_update(spark, sf01, tables, run_ts=dt.datetime(2023, 9, 1))
    assert_same(M.monthly_update(spark, sf01, tables, run_ts=dt.datetime(2023, 9, 1)), duck(sf01, M.MONTHLY_UPDATE_SQL))
    after = counts(spark, tables)
    assert after[0] - before[0] == len(duck(sf01, I.INGEST_REPORTS_SQL))
    assert M.monthly_update(spark, sf01, tables).count() == 0 and counts(spark, tables) == after
    runs = read_table(spark, tables, "forecast_archive").where("run_ts = timestamp_ntz'2023-09-01'").groupBy("company_code", "period").count()
    assert runs.count() > 0 and runs.where("count > 1").count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_series_follows_every_change_of_the_facts(spark, sf):
    base = data(sf)
    assert_same(M.monthly_series_update(spark, base), duck(base, M.MONTHLY_SERIES_UPDATE_SQL))
    tables = M.table_copies(spark, base, "series-test", "monthly_facts")
    facts, series = table_path(tables, "monthly_facts"), table_path(tables, "monthly_series")
    store.write_table(spark.createDataFrame([], M.SERIES), series)
    M.refresh_series(spark, facts, series)
    months = lambda: {r.period: r.volume for r in store.read_stored(spark, series, M.SERIES).collect()}
    whole = months()
    A.delete_date_range_from(spark, facts, dt.date(2023, 3, 1), dt.date(2023, 4, 30))
    gone = {r.period for r in M.refresh_series(spark, facts, series).where("volume is null and daily_volume is null").collect()}
    assert {dt.date(2023, 3, 1), dt.date(2023, 4, 1)} <= gone and months() == {p: v for p, v in whole.items() if p not in gone}
    assert M.refresh_series(spark, facts, series).count() == 0
    one = store.read_stored(spark, facts, MONTHLY_FACTS).where("period = date'2022-05-01'").limit(1)
    store.append_rows(one, facts)  # an exact copy counts
    assert [r.period for r in M.refresh_series(spark, facts, series).collect()] == [dt.date(2022, 5, 1)]
