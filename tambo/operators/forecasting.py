"""Per-series model fitting and forecasting as grouped Spark jobs.

Each series (one group of ``keys`` and, where relevant, ``target``) is sorted
and handed to a NumPy kernel inside ``applyInPandas``; a series is one row per
month, so a group is small whatever the raw data volume, and many series fit
in parallel. Before every fit the rows are repartitioned by the series keys
into a fixed number of partitions: adaptive execution would otherwise merge
the small shuffle partitions of these CPU-heavy groups into a few tasks.

A series whose quality status is not 'ok' gets its status and null values;
one bad series never fails the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tambo.models import boosted_trend as BT
from tambo.models import holt_winters as HW
from tambo.models import many_series as MS
from tambo.models import sarima as SA
from tambo.operators import features as X
from tambo.operators import series as S
from tambo.operators.evaluation import score_rank

EPOCH = dt.date(1970, 1, 1)
HW_SEASON = 12


def spread_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by series into enough partitions to keep every core busy."""
    sc = df.sparkSession.sparkContext
    return df.repartition(max(2 * sc.defaultParallelism, 8), *keys)


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _days(periods: pd.Series) -> np.ndarray:
    return np.array([(p - EPOCH).days for p in periods], dtype=float)


def recipe_matrix(days: np.ndarray, step: float) -> np.ndarray:
    """The 12 kept Fourier features (as in the feature recipe) for given days."""
    t = days / step
    cols = []
    lookup = {name: (fn, p, k) for name, fn, p, k in X.all_features()}
    for name in X.KEPT_FEATURES:
        fn, p, k = lookup[name]
        ang = 2 * np.pi * k * t / p
        cols.append(np.sin(ang) if fn == "sin" else np.cos(ang))
    return np.column_stack(cols)


MODEL_FIELDS = [
    T.StructField("target", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("trained_from", T.DateType()),
    T.StructField("trained_through", T.DateType()),
    T.StructField("params", T.ArrayType(T.DoubleType())),
]


def fit_boosted(train: DataFrame, status: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the trend-plus-boosting model per series and target.

    ``train`` holds ``(keys, target, period, value)`` training rows; ``status``
    holds ``(keys, status)``. Returns the model table.
    """
    keys = list(keys)
    rows = spread_by(train.join(status, keys), [*keys, "target"])
    schema = T.StructType(_key_fields(train, keys) + MODEL_FIELDS)
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update(target=[pdf["target"].iloc[0]], status=[pdf["status"].iloc[0]], n_train=[None],
                   trained_from=[None], trained_through=[None], params=[None])
        if out["status"][0] == "ok":
            out.update(n_train=[len(pdf)], trained_from=[pdf["period"].iloc[0]], trained_through=[pdf["period"].iloc[-1]])
            try:
                days = _days(pdf["period"])
                y = pdf["value"].to_numpy(dtype=float)
                step = float(np.median(np.diff(days)))
                out["params"] = [BT.fit(days, y, recipe_matrix(days, step), step).tolist()]
            except (ValueError, np.linalg.LinAlgError, FloatingPointError):
                out["status"] = ["failed"]
        return pd.DataFrame(out)[names]

    return rows.groupBy(*keys, "target").applyInPandas(run, schema)


def forecast_boosted(models: DataFrame, future: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Point predictions for the ``future`` periods ``(keys, period)`` of every model."""
    keys = list(keys)
    rows = spread_by(future.join(models.select(*keys, "target", "status", "params"), keys), [*keys, "target"])
    schema = T.StructType(_key_fields(future, keys) + [
        T.StructField("target", T.StringType()), T.StructField("period", T.DateType()),
        T.StructField("status", T.StringType()), T.StructField("value", T.DoubleType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period").reset_index(drop=True)
        out = pdf[[*keys, "target", "period", "status"]].copy()
        params = pdf["params"].iloc[0]
        if pdf["status"].iloc[0] == "ok" and params is not None:
            p = np.asarray(params, float)
            _, step, _, _ = BT.unpack(p)
            days = _days(pdf["period"])
            out["value"] = BT.predict(p, days, recipe_matrix(days, step))
        else:
            out["value"] = None
        return out

    return rows.groupBy(*keys, "target").applyInPandas(run, schema)


#: Series fitted as one matrix.
MANY = 256


def forecast_many(series: DataFrame, key: str, value: str, h: int, min_months: int = 24) -> DataFrame:
    """Forecast very many short monthly series ``(key, period, value)`` with the production model.

    A month without a row between a series' first and last counts as 0. Series
    of equal months stand next to each other, so a task fits them as matrices
    of up to 256 series; a series' result doesn't depend on its neighbours.
    Returns ``(key, period, status, forecast)`` for the ``h`` months after each
    series; one with fewer than ``min_months`` has status 'too_short' and null
    forecasts.
    """
    months = F.struct(F.months_between("period", F.lit("1970-01-01").cast("date")).cast("int").alias("m"), F.col(value).cast("double").alias("v"))
    rows = series.where(F.col(value).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(months)).alias("known"))
    rows = rows.select(F.col(key), F.col("known.m").alias("m"), F.col("known.v").alias("v"))
    rows = rows.withColumns({"first": F.col("m")[0], "n": F.element_at("m", -1) - F.col("m")[0] + 1})
    parts = max(2 * series.sparkSession.sparkContext.defaultParallelism, 8)
    rows = rows.repartitionByRange(parts, "first", "n", F.xxhash64(key)).sortWithinPartitions("first", "n", key)
    schema = T.StructType([series.schema[key], T.StructField("period", T.DateType()), T.StructField("status", T.StringType()), T.StructField("forecast", T.DoubleType())])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (first, n), equal in frame.groupby(["first", "n"], sort=False):
                periods = [dt.date(1970 + m // 12, m % 12 + 1, 1) for m in range(first, first + n + h)]
                days = np.array([(p - EPOCH).days for p in periods], float)
                for at in range(0, len(equal), MANY):
                    some = equal.iloc[at : at + MANY]
                    out = {key: np.repeat(some[key].to_numpy(), h), "period": periods[n:] * len(some), "status": "too_short", "forecast": None}
                    if n >= min_months:
                        y = np.zeros((len(some), n))
                        for row, (m, v) in enumerate(zip(some["m"], some["v"])):
                            y[row, np.asarray(m) - first] = v
                        features = recipe_matrix(days, float(np.median(np.diff(days[:n]))))
                        out |= {"status": "ok", "forecast": MS.forecast(days[:n], days[n:], y, features).ravel()}
                    yield pd.DataFrame(out)

    return rows.select(key, "m", "v", "first", "n").mapInPandas(run, schema)


def _split_series(series: DataFrame, keys: Sequence[str], cutoff) -> DataFrame:
    split = S.split_by_date(series, cutoff, keys)
    status = S.series_quality(series, keys).select(*keys, "status")
    return split.join(status, list(keys))


HW_FIELDS = [
    T.StructField("status", T.StringType()), T.StructField("n_train", T.LongType()),
    T.StructField("sse", T.DoubleType()), T.StructField("aic", T.DoubleType()),
    T.StructField("bic", T.DoubleType()), T.StructField("aicc", T.DoubleType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
    T.StructField("alpha", T.DoubleType()), T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()), T.StructField("initial_level", T.DoubleType()),
    T.StructField("initial_slope", T.DoubleType()),
]


def holt_winters(series: DataFrame, keys: Sequence[str], cutoff="2021-12-31", m: int = HW_SEASON) -> DataFrame:
    """Additive Holt-Winters per eligible series, fitted on rows up to ``cutoff``."""
    keys = list(keys)
    rows = spread_by(_split_series(series, keys, cutoff), keys)
    schema = T.StructType(_key_fields(series, keys) + HW_FIELDS)
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        train = pdf[pdf["split"] == "train"]
        n_test = int((pdf["split"] == "test").sum())
        out = {n: [None] for n in names}
        for k in keys:
            out[k] = [pdf[k].iloc[0]]
        out["status"] = [pdf["status"].iloc[0]]
        if out["status"][0] == "ok":
            out["n_train"] = [len(train)]
            try:
                f = HW.fit(train["volume"].to_numpy(float), "add", False, "add", m)
                aic, bic, aicc = HW.information_criteria(f.sse, f.n, m + 4)
                out.update(sse=[f.sse], aic=[aic], bic=[bic], aicc=[aicc], forecast=[f.forecast(n_test).tolist()],
                           alpha=[f.alpha], beta=[f.beta], gamma=[f.gamma], initial_level=[f.init_level], initial_slope=[f.init_slope])
            except (ValueError, np.linalg.LinAlgError, FloatingPointError):
                out["status"] = ["failed"]
        return pd.DataFrame(out)[names]

    return rows.groupBy(*keys).applyInPandas(run, schema)


def holt_winters_search(series: DataFrame, keys: Sequence[str], cutoff="2021-12-31") -> DataFrame:
    """All 24 smoothing candidates per series, scored on the dated holdout."""
    keys = list(keys)
    split = S.split_by_date(series, cutoff, keys)
    grid = X.parameter_grid(split.select(*keys).distinct())
    rows = spread_by(split.join(grid, keys), [*keys, "candidate_id"])
    schema = T.StructType(_key_fields(series, keys) + [
        T.StructField("candidate_id", T.IntegerType()), T.StructField("status", T.StringType()),
        T.StructField("rmspe", T.DoubleType()), T.StructField("rmse", T.DoubleType()), T.StructField("mape", T.DoubleType()),
    ])
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        first = pdf.iloc[0]
        out = {k: [first[k]] for k in keys}
        out.update(candidate_id=[int(first["candidate_id"])], status=["failed"], rmspe=[None], rmse=[None], mape=[None])
        train = pdf[pdf["split"] == "train"]["volume"].to_numpy(float)
        test = pdf[pdf["split"] == "test"]["volume"].to_numpy(float)
        try:
            f = HW.fit(train, first["trend"], bool(first["damped"]), first["seasonal"], int(first["seasonal_periods"]))
            pred = f.forecast(len(test))
            if not np.all(np.isfinite(pred)):
                raise ValueError("non-finite forecast")
            out["status"] = ["ok"]
            ok = np.isfinite(test) & (test != 0)
            if ok.any():
                e = test[ok] - pred[ok]
                out.update(rmspe=[float(np.sqrt(np.mean((e / test[ok]) ** 2)))], rmse=[float(np.sqrt(np.mean(e * e)))],
                           mape=[float(np.mean(np.abs(e / test[ok])))])
        except (ValueError, np.linalg.LinAlgError, FloatingPointError, ZeroDivisionError):
            pass
        return pd.DataFrame(out)[names]

    fits = rows.groupBy(*keys, "candidate_id").applyInPandas(run, schema)
    # The winner is marked in place: a join of the fits with themselves would fit every candidate twice.
    return fits.select(*keys, "candidate_id", "status", "rmspe", "rmse", "mape", (score_rank(keys) == 1).alias("chosen"))


SARIMA_FIELDS = [
    T.StructField("status", T.StringType()), T.StructField("n_train", T.LongType()),
    T.StructField("order", T.StringType()), T.StructField("p", T.IntegerType()), T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()), T.StructField("sp", T.IntegerType()), T.StructField("sd", T.IntegerType()),
    T.StructField("sq", T.IntegerType()), T.StructField("m", T.IntegerType()),
    T.StructField("aic", T.DoubleType()), T.StructField("bic", T.DoubleType()), T.StructField("sigma2", T.DoubleType()),
    T.StructField("nobs", T.IntegerType()), T.StructField("models_tried", T.IntegerType()),
    T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("params", T.ArrayType(T.DoubleType())),
    T.StructField("std_errors", T.ArrayType(T.DoubleType())),
    T.StructField("test_periods", T.ArrayType(T.DateType())), T.StructField("forecast", T.ArrayType(T.DoubleType())),
    T.StructField("lo", T.ArrayType(T.DoubleType())), T.StructField("hi", T.ArrayType(T.DoubleType())),
]


def sarima_fits(series: DataFrame, keys: Sequence[str], cutoff="2021-12-31", m: int = 12) -> DataFrame:
    """Stepwise seasonal ARIMA per eligible series, with test-month forecasts."""
    keys = list(keys)
    rows = spread_by(_split_series(series, keys, cutoff), keys)
    schema = T.StructType(_key_fields(series, keys) + SARIMA_FIELDS)
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        train = pdf[pdf["split"] == "train"]
        test = pdf[pdf["split"] == "test"]
        out = {n: [None] for n in names}
        for k in keys:
            out[k] = [pdf[k].iloc[0]]
        out["status"] = [pdf["status"].iloc[0]]
        out["n_train"] = [len(train)]
        if out["status"][0] == "ok":
            try:
                fit, tried = SA.auto_sarima(train["volume"].to_numpy(float), m)
                o = fit.order
                mean, lo, hi = fit.forecast(len(test))
                out.update(order=[o.label()], p=[o.p], d=[o.d], q=[o.q], sp=[o.P], sd=[o.D], sq=[o.Q], m=[o.m],
                           aic=[fit.aic], bic=[fit.bic], sigma2=[fit.sigma2], nobs=[fit.nobs], models_tried=[tried],
                           terms=[fit.term_names()], params=[fit.params.tolist()], std_errors=[fit.std_errors.tolist()],
                           test_periods=[list(test["period"])], forecast=[mean.tolist()], lo=[lo.tolist()], hi=[hi.tolist()])
            except (ValueError, np.linalg.LinAlgError, FloatingPointError):
                out["status"] = ["failed"]
        return pd.DataFrame(out)[names]

    return rows.groupBy(*keys).applyInPandas(run, schema)


def sarima_forecast(fits: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per test month: forecast with its 95% interval and the actual."""
    keys = list(keys)
    pts = fits.where(F.col("forecast").isNotNull()).select(
        *keys, F.inline(F.arrays_zip(F.col("test_periods").alias("period"), F.col("forecast").alias("forecast"),
                                     F.col("lo").alias("lo"), F.col("hi").alias("hi")))
    )
    return pts.join(series.select(*keys, "period", F.col("volume").alias("actual")), [*keys, "period"], "left")


def model_summary(sarima: DataFrame, hw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Coefficients, standard errors and fit statistics of both model families, long form."""
    keys = list(keys)
    coef = sarima.where(F.col("params").isNotNull()).select(
        *keys, F.lit("sarima").alias("model"), F.col("order").alias("spec"),
        F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("params").alias("estimate"), F.col("std_errors").alias("std_error"))),
    )
    stats = sarima.where(F.col("params").isNotNull()).select(
        *keys, F.lit("sarima").alias("model"), F.col("order").alias("spec"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("term"), F.col(s).cast("double").alias("estimate"), F.lit(None).cast("double").alias("std_error"))
                           for s in ("aic", "bic", "sigma2", "nobs")])),
    )
    hw_terms = ("alpha", "beta", "gamma", "initial_level", "initial_slope", "sse", "aic", "bic", "aicc")
    hws = hw.where(F.col("sse").isNotNull()).select(
        *keys, F.lit("holt_winters").alias("model"), F.lit("additive trend, additive season, m=12").alias("spec"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("term"), F.col(s).cast("double").alias("estimate"), F.lit(None).cast("double").alias("std_error"))
                           for s in hw_terms])),
    )
    return coef.unionByName(stats).unionByName(hws)
