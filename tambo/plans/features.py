"""Jobs for calendar features, the model-search grid and holdout evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tambo.operators import evaluation as E
from tambo.operators import features as X
from tambo.operators import series as S
from tambo.plans.series import COMPANY_MONTHLY_SERIES_SQL, company_series, facts

KEYS = ["company_code"]


def fourier_features(spark: SparkSession, base: str) -> DataFrame:
    """The 18 slow Fourier terms for every company series row."""
    return X.fourier_features(company_series(spark, base), KEYS)


def feature_recipe(spark: SparkSession, base: str) -> DataFrame:
    """The 12 kept terms, with the time step learned on training months only."""
    return X.feature_recipe(S.split_last_n(company_series(spark, base), KEYS, 6), KEYS)


def feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of each kept term with the volume of each company."""
    series = company_series(spark, base)
    return X.feature_correlation(X.feature_recipe(S.split_last_n(series, KEYS, 6), KEYS), series, KEYS)


def correlation_screen(spark: SparkSession, base: str) -> DataFrame:
    """Kept terms whose absolute correlation reaches 0.3."""
    return X.correlation_screen(feature_correlation(spark, base), 0.3)


def parameter_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every company paired with the 24 smoothing candidates."""
    return X.parameter_grid(facts(spark, base).select("company_code").distinct())


def calibrate(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal-naive holdout predictions and residuals on the last six months."""
    return E.calibrate(company_series(spark, base), KEYS, 6)


def holdout_forecast(spark: SparkSession, base: str) -> DataFrame:
    """History and holdout predictions with 95% bands."""
    series = company_series(spark, base)
    return E.holdout_forecast(series, E.calibrate(series, KEYS, 6), KEYS)


def holdout_error_pct(spark: SparkSession, base: str) -> DataFrame:
    """Relative holdout error of the seasonal-naive and naive forecasts."""
    return E.holdout_error_pct(company_series(spark, base), KEYS, 6)


def holdout_scores(spark: SparkSession, base: str) -> DataFrame:
    """RMSPE, RMSE and MAPE of simple candidates after 2021-12-31."""
    return E.holdout_scores(company_series(spark, base), KEYS, "2021-12-31")


def best_model(spark: SparkSession, base: str) -> DataFrame:
    """The winning simple candidate per company (lowest MAPE, nulls last)."""
    return E.best_model(holdout_scores(spark, base), KEYS)


def naive_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Rolling-origin naive forecasts one to three months ahead."""
    return E.naive_backtest(company_series(spark, base), KEYS)


_S = f"({COMPANY_MONTHLY_SERIES_SQL})"


def _fourier_sql(step_source: str, names: tuple[str, ...] | None, extra: str = "") -> str:
    terms = []
    for name, fn, p, k in X.all_features():
        if names is None or name in names:
            terms.append(f"SELECT '{name}' AS feature, '{fn}' AS fn, {p} AS p, {k} AS k")
    return f"""
WITH s AS (SELECT * FROM {_S}),
g AS (SELECT company_code, datediff('day', lag(period) OVER (PARTITION BY company_code ORDER BY period), period) AS gap
      FROM {step_source}),
st AS (SELECT company_code, median(gap) AS step FROM g GROUP BY company_code),
f AS ({' UNION ALL '.join(terms)})
SELECT r.company_code, r.period{extra}, f.feature,
       CASE WHEN f.fn = 'sin' THEN sin(2 * pi() * f.k * (epoch(r.period) / 86400 / st.step) / f.p)
            ELSE cos(2 * pi() * f.k * (epoch(r.period) / 86400 / st.step) / f.p) END AS value
FROM {{rows}} r JOIN st USING (company_code), f
WHERE st.step IS NOT NULL
"""


FOURIER_FEATURES_SQL = _fourier_sql("s", None).replace("{rows}", "s")

_SPLIT6 = f"""(SELECT company_code, period, volume,
  CASE WHEN period > max(period) OVER (PARTITION BY company_code) - INTERVAL 6 MONTH THEN 'test' ELSE 'train' END AS split
  FROM {_S})"""

FEATURE_RECIPE_SQL = _fourier_sql(f"(SELECT * FROM {_SPLIT6} WHERE split = 'train')", X.KEPT_FEATURES, ", r.split").replace("{rows}", _SPLIT6)

FEATURE_CORRELATION_SQL = f"""
WITH fr AS ({FEATURE_RECIPE_SQL}),
j AS (SELECT fr.company_code, fr.feature, fr.value, s.volume FROM fr JOIN {_S} s USING (company_code, period)),
a AS (SELECT company_code, feature, regr_count(volume, value) AS n, regr_sxx(volume, value) AS sxx,
             regr_syy(volume, value) AS syy, regr_sxy(volume, value) AS sxy FROM j GROUP BY 1, 2)
SELECT company_code, feature, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM a
"""

CORRELATION_SCREEN_SQL = f"SELECT * FROM ({FEATURE_CORRELATION_SQL}) WHERE abs(r) >= 0.3"

PARAMETER_GRID_SQL = """
WITH t(trend, ti) AS (VALUES ('add', 0), ('mul', 1)), d(damped, di) AS (VALUES (true, 0), (false, 1)),
s(seasonal, si) AS (VALUES ('add', 0), ('mul', 1)), m(seasonal_periods, mi) AS (VALUES (4, 0), (6, 1), (12, 2))
SELECT c.company_code, CAST(ti * 12 + di * 6 + si * 3 + mi AS INTEGER) AS candidate_id, trend, damped, seasonal, seasonal_periods
FROM (SELECT DISTINCT company_code FROM monthly_facts) c, t, d, s, m
"""

CALIBRATE_SQL = f"""
WITH s AS (SELECT * FROM {_SPLIT6})
SELECT s.company_code, s.period, s.volume AS actual, p.volume AS prediction, s.volume - p.volume AS residual
FROM s LEFT JOIN {_S} p ON p.company_code = s.company_code AND p.period = s.period - INTERVAL 12 MONTH
WHERE s.split = 'test'
"""

HOLDOUT_FORECAST_SQL = f"""
WITH c AS ({CALIBRATE_SQL}),
sd AS (SELECT company_code, sqrt(avg(residual * residual)) AS s FROM c GROUP BY 1)
SELECT company_code, period, 'actual' AS kind, volume AS value, CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi FROM {_S}
UNION ALL
SELECT c.company_code, c.period, 'prediction', c.prediction, c.prediction - 1.96 * sd.s, c.prediction + 1.96 * sd.s
FROM c LEFT JOIN sd USING (company_code)
"""

HOLDOUT_ERROR_PCT_SQL = f"""
WITH s AS (SELECT * FROM {_SPLIT6}),
nv AS (SELECT company_code, arg_max(volume, period) AS naive FROM s WHERE split = 'train' AND volume IS NOT NULL GROUP BY 1)
SELECT s.company_code, s.period, s.volume AS actual, p.volume AS snaive, nv.naive,
       p.volume / nullif(s.volume, 0) - 1 AS snaive_err, nv.naive / nullif(s.volume, 0) - 1 AS naive_err
FROM s LEFT JOIN {_S} p ON p.company_code = s.company_code AND p.period = s.period - INTERVAL 12 MONTH
LEFT JOIN nv ON nv.company_code = s.company_code
WHERE s.split = 'test'
"""

HOLDOUT_SCORES_SQL = f"""
WITH s AS (SELECT *, CASE WHEN period <= DATE '2021-12-31' THEN 'train' ELSE 'test' END AS split FROM {_S}),
tr AS (SELECT *, row_number() OVER (PARTITION BY company_code ORDER BY period DESC) AS rn FROM s WHERE split = 'train'),
ps AS (SELECT company_code, avg(volume) FILTER (WHERE rn <= 12) AS p2,
              arg_max(volume, period) FILTER (WHERE volume IS NOT NULL) AS p1 FROM tr GROUP BY 1),
c(candidate_id) AS (VALUES (0), (1), (2)),
pr AS (SELECT t.company_code, c.candidate_id, t.volume AS y,
              CASE c.candidate_id WHEN 0 THEN sn.volume WHEN 1 THEN ps.p1 ELSE ps.p2 END AS yhat
       FROM s t JOIN ps USING (company_code) CROSS JOIN c
       LEFT JOIN {_S} sn ON sn.company_code = t.company_code AND sn.period = t.period - INTERVAL 12 MONTH
       WHERE t.split = 'test'),
sc AS (SELECT * FROM pr WHERE y IS NOT NULL AND yhat IS NOT NULL AND y <> 0),
agg AS (SELECT company_code, candidate_id, count(*) AS n, sqrt(avg(((y - yhat) / y) ^ 2)) AS rmspe,
               sqrt(avg((y - yhat) ^ 2)) AS rmse, avg(abs((y - yhat) / y)) AS mape FROM sc GROUP BY 1, 2)
SELECT ps.company_code, CAST(c.candidate_id AS INTEGER) AS candidate_id, coalesce(agg.n, 0) AS n, agg.rmspe, agg.rmse, agg.mape
FROM ps CROSS JOIN c LEFT JOIN agg ON agg.company_code = ps.company_code AND agg.candidate_id = c.candidate_id
"""

BEST_MODEL_SQL = f"""
SELECT company_code, candidate_id, mape FROM (
  SELECT *, row_number() OVER (PARTITION BY company_code ORDER BY mape ASC NULLS LAST, candidate_id) AS rn
  FROM ({HOLDOUT_SCORES_SQL})) WHERE rn = 1
"""

NAIVE_BACKTEST_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY company_code ORDER BY period DESC) AS rn FROM {_S}),
o AS (SELECT company_code, period AS origin, volume AS forecast FROM s WHERE rn BETWEEN 2 AND 13)
SELECT o.company_code, o.origin, CAST(h.h AS INTEGER) AS h, a.period, a.volume AS actual, o.forecast,
       o.forecast - a.volume AS error
FROM o CROSS JOIN range(1, 4) h(h)
JOIN s a ON a.company_code = o.company_code AND a.period = o.origin + h.h * INTERVAL 1 MONTH
"""
