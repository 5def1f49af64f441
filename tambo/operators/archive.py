"""The forecast archive: run selection, audits, deletes and the forecast report.

The archive holds every forecast run, one row per company, run and forecast
month; runs are never overwritten, so a run executed twice appears twice. The
report joins actual monthly series to every vintage that predicted the month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.columns import ACTUAL_LABEL, days_in_month, run_label

KEYS = ["company_code"]
EXECUTION = ["company_code", "run_name", "run_ts"]


def relabel_runs(archive: DataFrame) -> DataFrame:
    """Distinct run names with their report label."""
    return archive.select("run_name").distinct().select("run_name", run_label("run_name").alias("label"))


def run_audit(archive: DataFrame) -> DataFrame:
    """Rows per execution, and executions per company and run name."""
    per_exec = archive.groupBy(*EXECUTION).agg(F.count("*").alias("rows"))
    w = Window.partitionBy("company_code", "run_name")
    return per_exec.withColumn("executions", F.count("*").over(w))


def select_run(archive: DataFrame, name: str, ts: dt.datetime | None = None) -> DataFrame:
    """One execution of a run: the given process time, else the latest per company."""
    rows = archive.where(F.col("run_name") == F.lit(name))
    if ts is not None:
        return rows.where(F.col("run_ts") == F.lit(ts).cast("timestamp_ntz"))
    latest = F.max("run_ts").over(Window.partitionBy("company_code"))
    return rows.withColumn("_latest", latest).where(F.col("run_ts") == F.col("_latest")).drop("_latest")


def run_match(name: str, ts: dt.datetime | None = None) -> Column:
    """True for archive rows of the named run (and execution, when ``ts`` is given)."""
    cond = F.col("run_name") == F.lit(name)
    if ts is not None:
        cond = cond & (F.col("run_ts") == F.lit(ts).cast("timestamp_ntz"))
    return F.coalesce(cond, F.lit(False))


def without_run(archive: DataFrame, name: str, ts: dt.datetime | None = None) -> DataFrame:
    """The archive minus a named run (or one execution of it)."""
    return archive.where(~run_match(name, ts))


def date_range_match(a: dt.date | str, b: dt.date | str) -> Column:
    """True for rows whose period lies in the inclusive range; false for a null period."""
    cond = F.col("period").between(F.lit(a).cast("date"), F.lit(b).cast("date"))
    return F.coalesce(cond, F.lit(False))


def without_date_range(facts: DataFrame, a: dt.date | str, b: dt.date | str) -> DataFrame:
    """Fact rows outside the inclusive range; rows with a null period stay."""
    return facts.where(~date_range_match(a, b))


def target_consistency(archive: DataFrame) -> DataFrame:
    """How far the daily forecast departs from the monthly forecast per day."""
    implied = F.try_divide(F.col("monthly_forecast"), days_in_month("period"))
    return archive.select(
        "company_code", "period", "run_name", "run_ts",
        implied.alias("implied_daily"),
        (F.try_divide(F.col("daily_forecast"), implied) - 1).alias("gap"),
    )


def consolidated(actuals: DataFrame, archive: DataFrame) -> DataFrame:
    """Actuals labelled 'Dato Real' stacked with every archived forecast row."""
    act = actuals.select("company_code", "period", "avg_price", "volume", "daily_volume", F.lit(ACTUAL_LABEL).alias("run_name"))
    fc = archive.select(
        "company_code", "period", F.lit(None).cast("double").alias("avg_price"),
        F.col("monthly_forecast").alias("volume"), F.col("daily_forecast").alias("daily_volume"),
        run_label("run_name").alias("run_name"),
    )
    return act.unionByName(fc)


def forecast_errors(actuals: DataFrame, archive: DataFrame, *further: str) -> DataFrame:
    """Each actual month paired with every archived forecast of it, with errors.

    Positive errors mean over-forecast; relative errors are fractions and null
    when the actual is null or zero. ``further`` archive columns come last.
    """
    fc = archive.select(
        "company_code", "period", "monthly_forecast", "daily_forecast",
        run_label("run_name").alias("run_name"), "run_ts", *further,
    )
    pairs = actuals.select("company_code", "period", "volume", "avg_price", "daily_volume").join(fc, ["company_code", "period"])
    return pairs.select(
        "company_code", "period", "volume", "avg_price", "daily_volume",
        "monthly_forecast", "daily_forecast", "run_name", "run_ts",
        (F.col("monthly_forecast") - F.col("volume")).alias("monthly_error"),
        (F.try_divide(F.col("monthly_forecast"), F.col("volume")) - 1).alias("monthly_rel"),
        (F.col("daily_forecast") - F.col("daily_volume")).alias("daily_error"),
        (F.try_divide(F.col("daily_forecast"), F.col("daily_volume")) - 1).alias("daily_rel"),
        *further,
    )


def run_extent(consolidated_rows: DataFrame) -> DataFrame:
    """First and last month of the actuals and of each run, per company."""
    return consolidated_rows.groupBy("company_code", "run_name").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )


def percent_label(rel: Column) -> Column:
    """``100*rel`` rounded half-even to 2 decimals, no trailing zeros, then '%'."""
    txt = F.bround(rel * 100, 2).cast("decimal(38,2)").cast("string")
    return F.when(rel.isNotNull(), F.concat(F.regexp_replace(txt, r"\.?0+$", ""), F.lit("%")))


def report_labels(errors: DataFrame) -> DataFrame:
    """Display columns for the error table: percent text, millions, month name."""
    return errors.select(
        "company_code", "period", "run_name", "run_ts",
        percent_label(F.col("monthly_rel")).alias("monthly_pct"),
        (F.col("volume") / 1e6).alias("volume_millions"),
        F.date_format("period", "yyyy-MMM").alias("month_label"),
    )


def with_horizon(archive: DataFrame) -> DataFrame:
    """Archive rows with the position of their period among all periods of the same stored execution.

    Months without an actual or a forecast count, so they don't move later ones
    to a shorter horizon.
    """
    place = F.dense_rank().over(Window.partitionBy(*EXECUTION).orderBy("period"))
    return archive.withColumn("horizon", place.cast("int"))


def error_by_horizon(actuals: DataFrame, archive: DataFrame) -> DataFrame:
    """Accuracy of archived forecasts by months ahead."""
    rows = forecast_errors(actuals, with_horizon(archive), "horizon").where(F.col("monthly_rel").isNotNull())
    return rows.groupBy("horizon").agg(
        F.count("*").alias("pairs"),
        F.avg(F.abs("monthly_rel")).alias("mape"),
        F.avg("monthly_rel").alias("bias"),
        F.max(F.abs("monthly_rel")).alias("worst"),
    )


def forecast_bands(actuals: DataFrame, archive: DataFrame) -> DataFrame:
    """95% band around each company's latest archived forecast, from past errors of the same horizon.

    Of executions at the same time, the one with the last run name counts. The
    band is null for a horizon without past errors or a null forecast.
    """
    placed = with_horizon(archive)
    errors = forecast_errors(actuals, placed, "horizon").where(F.col("monthly_rel").isNotNull())
    past = errors.groupBy("horizon").agg(F.count("*").alias("pairs"), F.sqrt(F.avg(F.col("monthly_rel") ** 2)).alias("_s"))
    latest = placed.groupBy("company_code").agg(F.max(F.struct("run_ts", "run_name")).alias("_r")).select("company_code", "_r.*")
    now = placed.join(latest, EXECUTION, "left_semi").select("company_code", "run_name", "run_ts", "period", "horizon", "monthly_forecast").distinct()
    spread = 1.96 * F.col("_s")
    return now.join(past, "horizon", "left").select(
        *EXECUTION, "period", "horizon", "monthly_forecast", F.coalesce("pairs", F.lit(0)).alias("pairs"),
        (F.col("monthly_forecast") * (1 - spread)).alias("lo"), (F.col("monthly_forecast") * (1 + spread)).alias("hi"),
    )


def accuracy(errors: DataFrame) -> DataFrame:
    """MAE, RMSE, MAPE, SMAPE, MASE and R squared per archived execution; null below two pairs."""
    y, f = F.col("volume"), F.col("monthly_forecast")
    rows = errors.where(y.isNotNull() & f.isNotNull())
    w = Window.partitionBy(*EXECUTION).orderBy("period")
    rows = rows.withColumn("_step", F.abs(y - F.lag(y).over(w)))
    e = y - f
    n = F.count("*")
    mase_den = F.avg("_step")
    agg = rows.groupBy(*EXECUTION).agg(
        n.alias("n"),
        F.when(n >= 2, F.avg(F.abs(e))).alias("mae"),
        F.when(n >= 2, F.sqrt(F.avg(e * e))).alias("rmse"),
        F.when((n >= 2) & (F.count_if(y == 0) == 0), 100 * F.avg(F.abs(F.try_divide(e, y)))).alias("mape_pct"),
        F.when(
            (n >= 2) & (F.count_if(F.abs(y) + F.abs(f) == 0) == 0),
            100 * F.avg(F.try_divide(F.abs(e), (F.abs(y) + F.abs(f)) / 2)),
        ).alias("smape_pct"),
        F.when(n >= 2, F.try_divide(F.avg(F.abs(e)), mase_den)).alias("mase"),
        F.when(n >= 2, F.try_divide(F.regr_sxy(f, y), F.sqrt(F.regr_sxx(f, y) * F.regr_syy(f, y)))).alias("_r"),
    )
    return agg.select(*EXECUTION, "n", "mae", "rmse", "mape_pct", "smape_pct", "mase", (F.col("_r") * F.col("_r")).alias("rsq"))
