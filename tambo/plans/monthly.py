"""The monthly cycle over several stored tables, and the stored national series.

A cycle keeps its intermediate tables in a folder of its own under ``runs``. A
step whose table is complete is not done again, and a table that other jobs
read takes a cycle's rows once (see ``sources.versions``). A cycle that was
stopped anywhere is therefore finished by the next call before anything else.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tambo.functions.columns import days_in_month, rollup_aggs, rollup_finish
from tambo.operators import archive as A
from tambo.operators import series as S
from tambo.plans.archive import publish_report
from tambo.plans.ingest import INGEST_REPORTS_SQL, MERGE_REPORT_REVISIONS_SQL, merge_report_revisions, prepare_load
from tambo.plans.modelling import stage_run
from tambo.plans.series import ROLLUP_SELECT
from tambo.session import new_work_dir
from tambo.sources import store
from tambo.sources.tables import FORECAST_ARCHIVE, MONTHLY_FACTS, read_table, table_path

SCORE_COLUMNS = [
    "company_code", "period", "volume", "daily_volume", "monthly_forecast", "daily_forecast", "run_name", "run_ts",
    "monthly_error", "monthly_rel", "daily_error", "daily_rel",
]


def table_copies(spark: SparkSession, base: str, job: str, *names: str) -> str:
    """A job-owned folder with copies of stored tables that the job may change."""
    folder = new_work_dir(spark, job)
    for name in names:
        store.write_table(read_table(spark, base, name), table_path(folder, name))
    return folder


def _complete(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table in ``folder``, made now unless an earlier call has completed it."""
    if not _complete(spark, folder):
        store.write_table(make(), folder)
    return spark.read.parquet(folder)


def _open_run(spark: SparkSession, runs: str) -> str | None:
    """Name of the cycle that was started and not finished, if any."""
    path = spark._jvm.org.apache.hadoop.fs.Path(runs)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []
    return next((n for n in names if not _complete(spark, f"{runs}/{n}/finished")), None)


def score_new_months(new_facts: DataFrame, archive: DataFrame) -> DataFrame:
    """Every archived forecast of the months in ``new_facts`` with its errors."""
    whole = F.when(F.count("volume") == F.count("*"), F.sum("volume"))
    months = new_facts.groupBy("company_code", "period").agg(whole.alias("volume"))
    months = months.withColumns({"daily_volume": F.col("volume") / days_in_month("period"), "avg_price": F.lit(None).cast("double")})
    return A.forecast_errors(months, archive).select(*SCORE_COLUMNS)


def monthly_update(spark: SparkSession, base: str, tables: str | None = None, out_dir: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load new reports, score old forecasts on their months, forecast again and refresh the report tables.

    ``tables`` holds the fact table and the forecast archive, which grow;
    ``out_dir`` takes the cycles' own tables (quarantined files among them) and
    the published report. Returns the scores. Without new months the result is
    empty and nothing is stored.
    """
    tables = tables or table_copies(spark, base, "monthly_update", "monthly_facts", "forecast_archive")
    out_dir = out_dir or f"{tables}/monthly_update"
    facts_path, archive_path = table_path(tables, "monthly_facts"), table_path(tables, "forecast_archive")
    name = _open_run(spark, f"{out_dir}/runs")
    if name is None:
        staged = new_work_dir(spark, "monthly_load")
        if prepare_load(spark, base, facts_path, staged).isEmpty():
            return spark.createDataFrame([], score_new_months(read_table(spark, tables, "monthly_facts"), read_table(spark, tables, "forecast_archive")).schema)
        mark = store.read_stored(spark, facts_path, MONTHLY_FACTS).agg(F.max("period")).first()[0]
        name = f"after-{mark or 'nothing'}"
        for part in ("quarantine", "appended"):  # the cycle begins with the first of its own tables
            store.write_table(spark.read.parquet(f"{staged}/{part}"), f"{out_dir}/runs/{name}/{part}")
    run = f"{out_dir}/runs/{name}"
    if not _complete(spark, f"{run}/appended"):
        prepare_load(spark, base, facts_path, run)
    new_facts = spark.read.schema(MONTHLY_FACTS).parquet(f"{run}/appended")
    scores = _once(spark, f"{run}/scores", lambda: score_new_months(new_facts, read_table(spark, tables, "forecast_archive")))
    store.append_rows(new_facts, facts_path, run=f"monthly-update-{name}")

    last = new_facts.agg(F.max("period")).first()[0]
    cutoff = last.replace(day=calendar.monthrange(last.year, last.month)[1])
    if not _complete(spark, f"{run}/forecasts"):
        series = S.rollup_series(read_table(spark, tables, "monthly_facts"), ["company_code"], S.DEFAULT_START, cutoff)
        stage_run(series, cutoff, run_ts or dt.datetime.now().replace(microsecond=0), f"{run}/forecasts")
    store.append_rows(spark.read.schema(FORECAST_ARCHIVE).parquet(f"{run}/forecasts"), archive_path, run=f"monthly-update-{name}")
    publish_report(spark, tables, f"{out_dir}/report", actual_end=cutoff)
    store.write_table(spark.createDataFrame([(name,)], "run string"), f"{run}/finished")
    return scores


SERIES = T.StructType([
    T.StructField("period", T.DateType()), T.StructField("volume", T.DoubleType()), T.StructField("avg_price", T.DoubleType()),
    T.StructField("daily_volume", T.DoubleType()), T.StructField("facts", T.StringType()),
])


def refresh_series(spark: SparkSession, facts_path: str, series_path: str) -> DataFrame:
    """Bring the stored national series up to date with the fact table; returns the months that changed.

    Each stored month carries a fingerprint of the fact rows it was made from
    (their number and sums of hashes, which no order changes). One pass over the
    facts finds the months whose rows differ, whatever changed them, so a stop
    between a change of the facts and this call does no harm. Other months keep
    their stored rows, and nothing is written if no month differs.
    """
    facts = store.read_stored(spark, facts_path, MONTHLY_FACTS).where(F.col("period") >= F.lit(S.DEFAULT_START))
    names = MONTHLY_FACTS.fieldNames()
    code = F.xxhash64(*names, *[F.isnull(c) for c in names])
    mark = F.concat_ws(" ", F.count("*"), F.sum(code.cast("decimal(38,0)")), F.bit_xor(code))
    now = facts.groupBy("period").agg(*rollup_aggs(), mark.alias("facts")).select("period", *rollup_finish(), "facts")
    stored = store.read_stored(spark, series_path, SERIES)
    old = stored.select("period", F.col("volume").alias("old_volume"), F.col("avg_price").alias("old_avg_price"), F.col("facts").alias("old_facts"))
    changed = now.join(old, "period", "full").where(~F.col("facts").eqNullSafe(F.col("old_facts")))
    staged = f"{new_work_dir(spark, 'series_changes')}/changes"
    store.write_table(changed, staged)
    changes = spark.read.schema(changed.schema).parquet(staged)
    if not changes.isEmpty():
        new = changes.where(F.col("facts").isNotNull()).select(*SERIES.fieldNames())
        store.rewrite_table(spark, series_path, SERIES, lambda rows: rows.join(changes.select("period"), "period", "left_anti").unionByName(new))
    return changes.select("period", "old_volume", "volume", "old_avg_price", "avg_price", "daily_volume")


def monthly_series_update(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Merge revised reports into the facts and restate the months of the stored national series that they touch.

    ``tables`` holds the fact table and the stored series. Without it, both are
    job-owned, and the series is first made from the stored facts.
    """
    own = tables or table_copies(spark, base, "monthly_series_update", "monthly_facts")
    facts_path, series_path = table_path(own, "monthly_facts"), table_path(own, "monthly_series")
    if not tables:
        store.write_table(spark.createDataFrame([], SERIES), series_path)
        refresh_series(spark, facts_path, series_path)
    merge_report_revisions(spark, base, facts_path)
    return refresh_series(spark, facts_path, series_path)


MONTHLY_UPDATE_SQL = f"""
WITH n AS (SELECT company_code, period, CASE WHEN count(volume) = count(*) THEN sum(volume) END AS volume
           FROM ({INGEST_REPORTS_SQL}) GROUP BY company_code, period),
m AS (SELECT *, volume / day(last_day(period)) AS daily_volume FROM n)
SELECT m.company_code, m.period, m.volume, m.daily_volume, f.monthly_forecast, f.daily_forecast,
       regexp_replace(f.run_name, 'Pronostico datos', 'Pronóstico') AS run_name, f.run_ts,
       f.monthly_forecast - m.volume AS monthly_error, f.monthly_forecast / nullif(m.volume, 0) - 1 AS monthly_rel,
       f.daily_forecast - m.daily_volume AS daily_error, f.daily_forecast / nullif(m.daily_volume, 0) - 1 AS daily_rel
FROM m JOIN forecast_archive f USING (company_code, period)
"""

MONTHLY_SERIES_UPDATE_SQL = f"""
WITH after AS ({MERGE_REPORT_REVISIONS_SQL}),
before AS (SELECT company_code, region, period, volume, area_name, area_code, price FROM monthly_facts),
touched AS (SELECT DISTINCT period FROM ((FROM before EXCEPT ALL FROM after) UNION ALL (FROM after EXCEPT ALL FROM before))),
o AS (SELECT period, {ROLLUP_SELECT} FROM before GROUP BY period),
n AS (SELECT period, {ROLLUP_SELECT} FROM after GROUP BY period)
SELECT t.period, o.volume AS old_volume, n.volume, o.avg_price AS old_avg_price, n.avg_price, n.daily_volume
FROM touched t LEFT JOIN o USING (period) LEFT JOIN n USING (period) WHERE t.period >= DATE '2010-01-01'
"""
