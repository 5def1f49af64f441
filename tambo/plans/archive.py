"""Jobs over the forecast archive and the forecast report.

Jobs that change a stored table (deletes) or publish files (the report and its
exports) work on tables under a job-owned folder in the shared checkpoint
location when they are given only the read-only input folder; pass ``store``
or ``out_dir`` to act on real tables instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tambo.operators import archive as A
from tambo.operators import series as S
from tambo.plans.series import COMPANY_MONTHLY_SERIES_SQL
from tambo.session import new_work_dir
from tambo.sources import store
from tambo.sources.tables import FORECAST_ARCHIVE, MONTHLY_FACTS, read_table

DEFAULT_RUN = "Pronostico datos 2023-01"
ACTUAL_END = dt.date(2023, 6, 30)


def archive(spark: SparkSession, base: str) -> DataFrame:
    """The stored forecast archive."""
    return read_table(spark, base, "forecast_archive")


def actuals(spark: SparkSession, base: str, actual_end=ACTUAL_END) -> DataFrame:
    """Company monthly series from 2010 up to ``actual_end``, the actuals of the report."""
    return S.rollup_series(read_table(spark, base, "monthly_facts"), ["company_code"], S.DEFAULT_START, actual_end)


def forecast_consolidated(spark: SparkSession, base: str) -> DataFrame:
    """Actuals and every archived forecast in one long table, labelled by run."""
    return A.consolidated(actuals(spark, base), archive(spark, base))


def forecast_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every archived forecast paired with its actual month, with errors."""
    return A.forecast_errors(actuals(spark, base), archive(spark, base))


def publish_report(spark: SparkSession, base: str, out_dir: str, run_date: dt.date | None = None, actual_end=ACTUAL_END) -> dict[str, str]:
    """Write the error, consolidated and run-extent tables and export two text files.

    Actuals count up to ``actual_end``. The exports land under ``<out_dir>/<run date>/``. Returns the written paths.
    """
    run_date = run_date or dt.date.today()
    paths = {
        "errors": f"{out_dir}/errors",
        "consolidated": f"{out_dir}/consolidated",
        "run_extent": f"{out_dir}/run_extent",
        "consolidated_csv": f"{out_dir}/{run_date.isoformat()}/consolidado",
        "errors_csv": f"{out_dir}/{run_date.isoformat()}/errores_pronostico",
    }
    known, archived = actuals(spark, base, actual_end), archive(spark, base)
    store.write_table(A.forecast_errors(known, archived), paths["errors"])
    store.write_table(A.consolidated(known, archived), paths["consolidated"])
    consolidated = spark.read.parquet(paths["consolidated"])
    store.write_table(A.run_extent(consolidated), paths["run_extent"])
    store.export_csv(consolidated, paths["consolidated_csv"])
    store.export_csv(spark.read.parquet(paths["errors"]), paths["errors_csv"])
    return paths


def forecast_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Score archived forecasts against actuals; publishes all report tables."""
    paths = publish_report(spark, base, out_dir or new_work_dir(spark, "forecast_report"))
    return spark.read.parquet(paths["errors"])


def run_extent(spark: SparkSession, base: str) -> DataFrame:
    """First and last month of the actuals and of each run, per company."""
    return A.run_extent(forecast_consolidated(spark, base))


def relabel_run(spark: SparkSession, base: str) -> DataFrame:
    """Report label of every stored run name."""
    return A.relabel_runs(archive(spark, base))


def run_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows per run execution and executions per run, to spot repeated runs."""
    return A.run_audit(archive(spark, base))


def select_run(spark: SparkSession, base: str, name: str = DEFAULT_RUN, ts: dt.datetime | None = None) -> DataFrame:
    """One execution of a named run: the given one, else each company's latest."""
    return A.select_run(archive(spark, base), name, ts)


def _working_copy(spark: SparkSession, base: str, name: str) -> str:
    path = f"{new_work_dir(spark, name)}/{name}"
    store.write_table(read_table(spark, base, name), path)
    return path


def delete_run_from(spark: SparkSession, path: str, name: str = DEFAULT_RUN, ts: dt.datetime | None = None) -> DataFrame:
    """Delete a run (or one execution) from the archive stored at ``path``.

    Prints the matching row count before and after, rewrites the table and
    returns it as re-read from storage.
    """
    stored = store.read_stored(spark, path, FORECAST_ARCHIVE)
    before = stored.where(A.run_match(name, ts)).count()
    store.rewrite_table(spark, path, FORECAST_ARCHIVE, lambda rows: A.without_run(rows, name, ts))
    reread = store.read_stored(spark, path, FORECAST_ARCHIVE)
    after = reread.where(A.run_match(name, ts)).count()
    print(f"delete_run {name!r} ts={ts}: {before} rows before, {after} after")
    return reread


def delete_run(spark: SparkSession, base: str, store_path: str | None = None, name: str = DEFAULT_RUN, ts: dt.datetime | None = None) -> DataFrame:
    """Remove a named run from the archive; the deletion survives a re-read."""
    path = store_path or _working_copy(spark, base, "forecast_archive")
    return delete_run_from(spark, path, name, ts)


def delete_date_range_from(spark: SparkSession, path: str, a=dt.date(2023, 3, 1), b=dt.date(2023, 4, 30)) -> DataFrame:
    """Delete fact rows with ``a <= period <= b`` from the table at ``path``."""
    stored = store.read_stored(spark, path, MONTHLY_FACTS)
    before = stored.where(A.date_range_match(a, b)).count()
    store.rewrite_table(spark, path, MONTHLY_FACTS, lambda rows: A.without_date_range(rows, a, b))
    reread = store.read_stored(spark, path, MONTHLY_FACTS)
    after = reread.where(A.date_range_match(a, b)).count()
    print(f"delete_date_range {a}..{b}: {before} rows before, {after} after")
    return reread


def delete_date_range(spark: SparkSession, base: str, store_path: str | None = None, a=dt.date(2023, 3, 1), b=dt.date(2023, 4, 30)) -> DataFrame:
    """Remove facts in an inclusive date range before those months are reloaded."""
    path = store_path or _working_copy(spark, base, "monthly_facts")
    return delete_date_range_from(spark, path, a, b)


def export_report_csv(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Export the consolidated and error tables; returns the consolidated file's lines."""
    paths = publish_report(spark, base, out_dir or new_work_dir(spark, "export_report_csv"))
    return store.read_lines(spark, paths["consolidated_csv"])


def report_labels(spark: SparkSession, base: str) -> DataFrame:
    """Error table with percent, millions and month-name display columns."""
    return A.report_labels(forecast_errors(spark, base))


def target_consistency(spark: SparkSession, base: str) -> DataFrame:
    """How far each daily forecast departs from its monthly forecast per day."""
    return A.target_consistency(archive(spark, base))


def forecast_error_by_horizon(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of archived forecasts by months ahead."""
    return A.error_by_horizon(actuals(spark, base), archive(spark, base))


def forecast_bands(spark: SparkSession, base: str) -> DataFrame:
    """Each company's current forecast with a 95% band as wide as past forecasts missed."""
    return A.forecast_bands(actuals(spark, base), archive(spark, base))


def accuracy_table(spark: SparkSession, base: str) -> DataFrame:
    """MAE, RMSE, MAPE, SMAPE, MASE and R squared per archived execution."""
    return A.accuracy(forecast_errors(spark, base))


def _label(c: str) -> str:
    return (
        f"CASE WHEN strpos({c}, 'Pronostico datos') > 0 THEN "
        f"substr({c}, 1, strpos({c}, 'Pronostico datos') - 1) || 'Pronóstico' || "
        f"substr({c}, strpos({c}, 'Pronostico datos') + 16) ELSE {c} END"
    )


_ACTUALS = COMPANY_MONTHLY_SERIES_SQL

FORECAST_CONSOLIDATED_SQL = f"""
WITH a AS ({_ACTUALS})
SELECT company_code, period, avg_price, volume, daily_volume, 'Dato Real' AS run_name FROM a
UNION ALL
SELECT company_code, period, CAST(NULL AS DOUBLE), monthly_forecast, daily_forecast, {_label('run_name')}
FROM forecast_archive
"""

FORECAST_REPORT_SQL = f"""
WITH a AS ({_ACTUALS})
SELECT a.company_code, a.period, a.volume, a.avg_price, a.daily_volume,
       f.monthly_forecast, f.daily_forecast, {_label('f.run_name')} AS run_name, f.run_ts,
       f.monthly_forecast - a.volume AS monthly_error,
       f.monthly_forecast / nullif(a.volume, 0) - 1 AS monthly_rel,
       f.daily_forecast - a.daily_volume AS daily_error,
       f.daily_forecast / nullif(a.daily_volume, 0) - 1 AS daily_rel
FROM a JOIN forecast_archive f ON a.company_code = f.company_code AND a.period = f.period
"""

RUN_EXTENT_SQL = f"""
WITH c AS ({FORECAST_CONSOLIDATED_SQL})
SELECT company_code, run_name, min(period) AS first_period, max(period) AS last_period
FROM c GROUP BY company_code, run_name
"""

RELABEL_RUN_SQL = f"SELECT run_name, {_label('run_name')} AS label FROM (SELECT DISTINCT run_name FROM forecast_archive)"

RUN_AUDIT_SQL = """
WITH e AS (SELECT company_code, run_name, run_ts, count(*) AS rows FROM forecast_archive GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY company_code, run_name) AS executions FROM e
"""

SELECT_RUN_SQL = """
WITH r AS (SELECT * FROM forecast_archive WHERE run_name = 'Pronostico datos 2023-01')
SELECT * FROM r WHERE run_ts = (SELECT max(run_ts) FROM r r2 WHERE r2.company_code = r.company_code)
"""

DELETE_RUN_SQL = "SELECT * FROM forecast_archive WHERE NOT coalesce(run_name = 'Pronostico datos 2023-01', false)"

DELETE_DATE_RANGE_SQL = """
SELECT * FROM monthly_facts WHERE NOT coalesce(period BETWEEN DATE '2023-03-01' AND DATE '2023-04-30', false)
"""

TARGET_CONSISTENCY_SQL = """
SELECT company_code, period, run_name, run_ts,
       monthly_forecast / day(last_day(period)) AS implied_daily,
       daily_forecast / nullif(monthly_forecast / day(last_day(period)), 0) - 1 AS gap
FROM forecast_archive
"""

FORECAST_ERROR_BY_HORIZON_SQL = f"""
WITH a AS ({_ACTUALS}),
p AS (SELECT *, dense_rank() OVER (PARTITION BY company_code, run_name, run_ts ORDER BY period) AS horizon FROM forecast_archive),
h AS (SELECT horizon, p.monthly_forecast / nullif(a.volume, 0) - 1 AS monthly_rel FROM p JOIN a USING (company_code, period)
      WHERE monthly_rel IS NOT NULL)
SELECT CAST(horizon AS INTEGER) AS horizon, count(*) AS pairs, avg(abs(monthly_rel)) AS mape,
       avg(monthly_rel) AS bias, max(abs(monthly_rel)) AS worst
FROM h GROUP BY horizon
"""

FORECAST_BANDS_SQL = f"""
WITH a AS ({_ACTUALS}),
p AS (SELECT *, dense_rank() OVER (PARTITION BY company_code, run_name, run_ts ORDER BY period) AS horizon FROM forecast_archive),
e AS (SELECT horizon, p.monthly_forecast / nullif(a.volume, 0) - 1 AS rel FROM p JOIN a USING (company_code, period)),
s AS (SELECT horizon, count(rel) AS pairs, sqrt(avg(rel ^ 2)) AS s FROM e GROUP BY horizon),
l AS (SELECT company_code, max(struct_pack(t := run_ts, n := run_name)) AS r FROM forecast_archive GROUP BY company_code),
n AS (SELECT DISTINCT p.company_code, run_name, run_ts, period, CAST(horizon AS INTEGER) AS horizon, monthly_forecast
      FROM p JOIN l ON l.company_code = p.company_code AND l.r.t = run_ts AND l.r.n = run_name)
SELECT n.*, coalesce(pairs, 0) AS pairs, monthly_forecast * (1 - 1.96 * s) AS lo, monthly_forecast * (1 + 1.96 * s) AS hi
FROM n LEFT JOIN s USING (horizon)
"""

ACCURACY_TABLE_SQL = f"""
WITH r AS (SELECT * FROM ({FORECAST_REPORT_SQL}) WHERE volume IS NOT NULL AND monthly_forecast IS NOT NULL),
s AS (SELECT *, abs(volume - lag(volume) OVER (PARTITION BY company_code, run_name, run_ts ORDER BY period)) AS step FROM r)
SELECT company_code, run_name, run_ts, count(*) AS n,
       CASE WHEN count(*) >= 2 THEN avg(abs(volume - monthly_forecast)) END AS mae,
       CASE WHEN count(*) >= 2 THEN sqrt(avg((volume - monthly_forecast) ^ 2)) END AS rmse,
       CASE WHEN count(*) >= 2 AND count(*) FILTER (WHERE volume = 0) = 0 THEN 100 * avg(abs((volume - monthly_forecast) / volume)) END AS mape_pct,
       CASE WHEN count(*) >= 2 AND count(*) FILTER (WHERE abs(volume) + abs(monthly_forecast) = 0) = 0
            THEN 100 * avg(abs(volume - monthly_forecast) / ((abs(volume) + abs(monthly_forecast)) / 2)) END AS smape_pct,
       CASE WHEN count(*) >= 2 THEN avg(abs(volume - monthly_forecast)) / nullif(avg(step), 0) END AS mase,
       CASE WHEN count(*) >= 2 AND var_pop(volume) > 0 AND var_pop(monthly_forecast) > 0
            THEN power(corr(volume, monthly_forecast), 2) END AS rsq
FROM s GROUP BY company_code, run_name, run_ts
"""
