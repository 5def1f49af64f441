"""Forecasting jobs: model fits, stored models, production runs and backfills.

Fits run as grouped jobs per company series (see operators/forecasting).
Jobs that store models or append forecast runs write under a job-owned
folder in the shared checkpoint location unless a target path is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambo.functions.columns import RUN_PREFIX
from tambo.operators import features as X
from tambo.operators import forecasting as FC
from tambo.operators import series as S
from tambo.session import new_work_dir
from tambo.sources import store
from tambo.sources.tables import ARCHIVE_COLUMNS, FORECAST_ARCHIVE, read_table
from tambo.plans.deliveries import producer_monthly_series
from tambo.plans.series import company_series

KEYS = ["company_code"]
DEFAULT_CUTOFF = dt.date(2023, 6, 30)
HORIZON = 13


def _month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


DEFAULT_BACKFILL = _month_ends(dt.date(2022, 6, 1), dt.date(2023, 5, 1))


def run_name(cutoff: dt.date) -> str:
    """Archive name of the run for a cutoff, e.g. 'Pronostico datos 2023-06'."""
    return f"{RUN_PREFIX} {cutoff:%Y-%m}"


def holt_winters(spark: SparkSession, base: str) -> DataFrame:
    """Additive Holt-Winters per company series, trained up to 2021-12-31."""
    hw = FC.holt_winters(company_series(spark, base), KEYS, "2021-12-31")
    return hw.select(*KEYS, "status", "n_train", "sse", "aic", "bic", "aicc", "forecast")


def holt_winters_search(spark: SparkSession, base: str) -> DataFrame:
    """All 24 smoothing candidates per company, scored, with the chosen one marked."""
    return FC.holt_winters_search(company_series(spark, base), KEYS, "2021-12-31")


def _training_rows(series: DataFrame, keys, holdout: int | None) -> DataFrame:
    stacked = S.stack_targets(series, keys)
    if holdout is None:
        return stacked
    split = S.split_last_n(series, keys, holdout).where(F.col("split") == "train").select(*keys, "period")
    return stacked.join(split, [*keys, "period"], "left_semi")


def fit_models(series: DataFrame, keys=KEYS, holdout: int | None = 6) -> DataFrame:
    """Model table for both targets; ``holdout`` months are held out (None: refit on all)."""
    status = S.series_quality(series, keys).select(*keys, "status")
    return FC.fit_boosted(_training_rows(series, keys, holdout), status, keys)


def _store_models(spark: SparkSession, models: DataFrame, path: str) -> DataFrame:
    store.write_table(models, path, partition_by=["target"])
    return spark.read.parquet(path).select(*KEYS, "target", "status", "n_train", "trained_from", "trained_through", "params")


def fit_boosted_trend(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Fit the production model on the training months of every company, both targets."""
    path = model_path or f"{new_work_dir(spark, 'fit_boosted_trend')}/models"
    return _store_models(spark, fit_models(company_series(spark, base), KEYS, 6), path)


def refit_models(spark: SparkSession, base: str, cutoff: dt.date = DEFAULT_CUTOFF, model_path: str | None = None) -> DataFrame:
    """Retrain on all months up to ``cutoff``; replaces the stored model table."""
    path = model_path or f"{new_work_dir(spark, 'refit_models')}/models"
    series = company_series(spark, base, S.DEFAULT_START, cutoff)
    return _store_models(spark, fit_models(series, KEYS, None), path)


def _future(series: DataFrame, keys, h: int = HORIZON) -> DataFrame:
    return S.future_frame(series, keys, h).select(*keys, "period")


def forecast_horizon(spark: SparkSession, base: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """13 monthly predictions after each series ends, both targets, from refitted models."""
    series = company_series(spark, base, S.DEFAULT_START, cutoff)
    models = fit_models(series, KEYS, None)
    return FC.forecast_boosted(models, _future(series, KEYS), KEYS).select(*KEYS, "target", "period", "status", "value")


def side_by_side(preds: DataFrame, keys) -> DataFrame:
    """Monthly and daily predictions next to each other where both exist."""
    both = preds.groupBy(*keys, "period").agg(
        F.max(F.when(F.col("target") == "volume", F.col("value"))).alias("monthly_forecast"),
        F.max(F.when(F.col("target") == "daily_volume", F.col("value"))).alias("daily_forecast"),
    )  # one pass: a join of the predictions with themselves would fit every model twice
    return both.where(F.col("monthly_forecast").isNotNull() & F.col("daily_forecast").isNotNull())


def _archive_copy(spark: SparkSession, base: str, name: str) -> str:
    path = f"{new_work_dir(spark, name)}/forecast_archive"
    store.write_table(read_table(spark, base, "forecast_archive"), path)
    return path


def stage_run(series: DataFrame, cutoff: dt.date, run_ts: dt.datetime, path: str) -> DataFrame:
    """Refit on ``series``, forecast 13 months and write the archive rows of the cutoff's run to ``path``."""
    preds = FC.forecast_boosted(fit_models(series, KEYS, None), _future(series, KEYS), KEYS)
    rows = side_by_side(preds, KEYS).select(
        *KEYS, "period", "monthly_forecast", "daily_forecast",
        F.lit(run_name(cutoff)).alias("run_name"), F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
    )
    store.write_table(rows, path)
    return series.sparkSession.read.schema(FORECAST_ARCHIVE).parquet(path).select(*ARCHIVE_COLUMNS)


def forecast_run(spark: SparkSession, base: str, cutoff: dt.date = DEFAULT_CUTOFF, run_ts: dt.datetime | None = None,
                 archive_path: str | None = None) -> DataFrame:
    """Refit from a cutoff, forecast 13 months and append the named run to the archive."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    path = archive_path or _archive_copy(spark, base, "forecast_run")
    series = company_series(spark, base, S.DEFAULT_START, cutoff)
    appended = stage_run(series, cutoff, run_ts, f"{new_work_dir(spark, 'forecast_run_rows')}/rows")
    store.append_rows(appended, path)
    return appended


def national_forecast_run(spark: SparkSession, base: str, cutoff: dt.date = DEFAULT_CUTOFF, run_ts: dt.datetime | None = None,
                          archive_path: str | None = None) -> DataFrame:
    """Forecast the national monthly and daily volume for 13 months and append the named run to its archive.

    A month's volume is the sum of its known volumes, so one unknown value does
    not void it; a month without any is missing. Under 24 months give no rows.
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    facts = read_table(spark, base, "monthly_facts").where(F.col("period").between(F.lit(S.DEFAULT_START), F.lit(cutoff)))
    months = facts.groupBy("period").agg(F.sum("volume").alias("volume")).where(F.col("volume").isNotNull())
    per_day = F.col("volume") / F.day(F.last_day("period"))
    keys = ["series"]
    training = months.select(
        F.lit("national").alias("series"), "period",
        F.inline(F.array(
            F.struct(F.lit("volume").alias("target"), F.col("volume").alias("value")),
            F.struct(F.lit("daily_volume").alias("target"), per_day.alias("value")),
        )),
    )
    long_enough = training.groupBy("series").agg(F.count_distinct("period").alias("months")).where("months >= 24")
    models = FC.fit_boosted(training, long_enough.select("series", F.lit("ok").alias("status")), keys)
    preds = FC.forecast_boosted(models, _future(training, keys), keys)
    rows = side_by_side(preds, keys).select(
        "period", "monthly_forecast", "daily_forecast",
        F.lit(run_name(cutoff)).alias("run_name"), F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
    )
    staged = f"{new_work_dir(spark, 'national_run_rows')}/rows"
    store.write_table(rows, staged)
    appended = spark.read.parquet(staged)
    store.append_rows(appended, archive_path or f"{new_work_dir(spark, 'national_forecast_run')}/national_archive")
    return appended


def producer_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Monthly litres of every producer for the 13 months after its series ends."""
    return FC.forecast_many(producer_monthly_series(spark, base), "producer_id", "litres", HORIZON)


def backfill_forecast_runs(spark: SparkSession, base: str, cutoffs: list[dt.date] | None = None,
                           run_ts: dict[dt.date, dt.datetime] | None = None, archive_path: str | None = None) -> DataFrame:
    """Recreate the monthly runs of past cutoffs, skipping archived ones.

    Each cutoff's run, fitted for all companies in parallel, is appended before
    the next cutoff starts. A run whose name is already archived for a company
    is skipped, so a restart after a stop goes on with the first missing run.
    """
    cutoffs = sorted(cutoffs or DEFAULT_BACKFILL)
    run_ts = run_ts or {c: dt.datetime.combine(c + dt.timedelta(days=7), dt.time(8, 0)) for c in cutoffs}
    path = archive_path or _archive_copy(spark, base, "backfill_forecast_runs")
    staged = new_work_dir(spark, "backfill_rows")
    for cutoff in cutoffs:
        archived = store.read_stored(spark, path, FORECAST_ARCHIVE).where(F.col("run_name") == run_name(cutoff))
        pending = company_series(spark, base, S.DEFAULT_START, cutoff).join(archived.select(*KEYS), KEYS, "left_anti")
        store.append_rows(stage_run(pending, cutoff, run_ts[cutoff], f"{staged}/{cutoff:%Y-%m}"), path)
    runs = [f"{staged}/{cutoff:%Y-%m}" for cutoff in cutoffs]
    return spark.read.schema(FORECAST_ARCHIVE).parquet(*runs).select(*ARCHIVE_COLUMNS)


def model_store(spark: SparkSession, base: str, kind: str = "Mensual", model_path: str | None = None) -> DataFrame:
    """Store the fitted model table and load the model for a forecast type.

    'Mensual' loads the monthly-volume model; any other type loads the
    per-day model.
    """
    path = model_path or f"{new_work_dir(spark, 'model_store')}/models"
    store.write_table(fit_models(company_series(spark, base), KEYS, 6), path, partition_by=["target"])
    target = "volume" if kind == "Mensual" else "daily_volume"
    loaded = spark.read.parquet(path).where(F.col("target") == target)
    return loaded.select(*KEYS, "target", "status", "n_train", "trained_from", "trained_through", "params")


def develop_model(spark: SparkSession, base: str, holdout: int = 6, model_path: str | None = None) -> DataFrame:
    """Split, screen features, fit, score on the holdout, refit on all data and store.

    Returns one row per company and target with the holdout accuracy of the
    production model and the number of features that pass the correlation
    screen.
    """
    series = company_series(spark, base)
    split = S.split_last_n(series, KEYS, holdout)
    screen = X.correlation_screen(X.feature_correlation(X.feature_recipe(split, KEYS), series, KEYS), 0.3)
    kept = screen.groupBy(*KEYS).agg(F.count("*").alias("screened_features"))
    models = fit_models(series, KEYS, holdout)
    test = split.where(F.col("split") == "test").select(*KEYS, "period")
    preds = FC.forecast_boosted(models, test, KEYS)
    actual = S.stack_targets(series, KEYS).select(*KEYS, "period", "target", F.col("value").alias("actual"))
    scored = preds.join(actual, [*KEYS, "target", "period"]).select(*KEYS, "target", "period", "actual", F.col("value").alias("prediction"))
    y, f = F.col("actual"), F.col("prediction")
    ok = scored.where(y.isNotNull() & f.isNotNull())
    step = F.abs(y - F.lag(y).over(Window.partitionBy(*KEYS, "target").orderBy("period")))
    ok = ok.withColumn("_step", step)
    e = y - f
    n = F.count("*")
    acc = ok.groupBy(*KEYS, "target").agg(
        n.alias("n_test"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.abs(F.try_divide(e, y)))).alias("mape_pct"),
        (100 * F.avg(F.try_divide(F.abs(e), (F.abs(y) + F.abs(f)) / 2))).alias("smape_pct"),
        F.when(n >= 2, F.try_divide(F.avg(F.abs(e)), F.avg("_step"))).alias("mase"),
        F.when(n >= 2, F.try_divide(F.regr_sxy(f, y), F.sqrt(F.regr_sxx(f, y) * F.regr_syy(f, y)))).alias("_r"),
    ).withColumn("rsq", F.col("_r") * F.col("_r")).drop("_r")
    refit = fit_models(series, KEYS, None)
    path = model_path or f"{new_work_dir(spark, 'develop_model')}/models"
    stored = _store_models(spark, refit, path)
    out = models.select(*KEYS, "target", "status", "n_train", "trained_through").join(acc, [*KEYS, "target"], "left")
    out = out.join(stored.select(*KEYS, "target", F.col("trained_through").alias("refit_through")), [*KEYS, "target"], "left")
    return out.join(kept, KEYS, "left").withColumn("screened_features", F.coalesce("screened_features", F.lit(0)))


def auto_sarima(spark: SparkSession, base: str) -> DataFrame:
    """Stepwise seasonal ARIMA per company series, trained up to 2021-12-31."""
    fits = FC.sarima_fits(company_series(spark, base), KEYS, "2021-12-31")
    return fits.select(*KEYS, "status", "n_train", "order", "p", "d", "q", "sp", "sd", "sq", "m", "aic", "bic", "sigma2", "nobs", "models_tried")


def sarima_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Test-month forecasts of each company's seasonal ARIMA with 95% intervals."""
    series = company_series(spark, base)
    return FC.sarima_forecast(FC.sarima_fits(series, KEYS, "2021-12-31"), series, KEYS)


def model_summary(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients, standard errors and fit statistics of the per-company models."""
    series = company_series(spark, base)
    return FC.model_summary(FC.sarima_fits(series, KEYS, "2021-12-31"), FC.holt_winters(series, KEYS, "2021-12-31"), KEYS)

