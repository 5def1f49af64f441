"""Holdout evaluation of simple predictors on every series.

Predictions are plain DataFrame joins: the seasonal-naive forecast is the
series shifted by twelve calendar months, the naive forecast is the last
non-null training value. Scores aggregate per series and candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.operators import series as S

CANDIDATE_NAMES = {0: "seasonal_naive", 1: "naive", 2: "mean_last_12"}


def seasonal_naive(series: DataFrame, keys: Sequence[str], value: str = "volume", lag_months: int = 12) -> DataFrame:
    """``(keys, period, snaive)``: the value ``lag_months`` calendar months earlier."""
    return series.select(*keys, F.add_months("period", lag_months).alias("period"), F.col(value).alias("snaive"))


def last_training_value(split_rows: DataFrame, keys: Sequence[str], value: str = "volume") -> DataFrame:
    """The latest non-null training value of each series."""
    train = split_rows.where((F.col("split") == "train") & F.col(value).isNotNull())
    return train.groupBy(*keys).agg(F.max_by(value, "period").alias("naive"))


def calibrate(series: DataFrame, keys: Sequence[str], n: int = 6) -> DataFrame:
    """Actual, seasonal-naive prediction and residual on the last ``n`` months."""
    test = S.split_last_n(series, keys, n).where(F.col("split") == "test")
    rows = test.join(seasonal_naive(series, keys), [*keys, "period"], "left")
    return rows.select(
        *keys, "period", F.col("volume").alias("actual"), F.col("snaive").alias("prediction"),
        (F.col("volume") - F.col("snaive")).alias("residual"),
    )


def holdout_forecast(series: DataFrame, calibrated: DataFrame, keys: Sequence[str], z: float = 1.96) -> DataFrame:
    """History as 'actual' rows and holdout predictions with constant-width bands."""
    s = calibrated.groupBy(*keys).agg(F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("_s"))
    pred = calibrated.join(s, list(keys), "left").select(
        *keys, "period", F.lit("prediction").alias("kind"), F.col("prediction").alias("value"),
        (F.col("prediction") - z * F.col("_s")).alias("lo"), (F.col("prediction") + z * F.col("_s")).alias("hi"),
    )
    act = series.select(
        *keys, "period", F.lit("actual").alias("kind"), F.col("volume").alias("value"),
        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
    )
    return act.unionByName(pred)


def pivot_models(preds: DataFrame, keys: Sequence[str], models: Sequence[str]) -> DataFrame:
    """One column per model beside the keys and period; absent predictions are null.

    ``preds`` holds long rows ``(keys, period, model, prediction)``. The model
    names are given, so the pivot needs no extra pass to find them.
    """
    return preds.groupBy(*keys, "period").pivot("model", list(models)).agg(F.first("prediction"))


def holdout_error_pct(series: DataFrame, keys: Sequence[str], n: int = 6) -> DataFrame:
    """Relative holdout error of the seasonal-naive and naive forecasts per month."""
    split = S.split_last_n(series, keys, n)
    test = split.where(F.col("split") == "test").select(*keys, "period", F.col("volume").alias("actual"))
    snaive = test.join(seasonal_naive(series, keys), [*keys, "period"]).select(
        *keys, "period", F.lit("snaive").alias("model"), F.col("snaive").alias("prediction"))
    naive = test.join(last_training_value(split, keys), list(keys)).select(
        *keys, "period", F.lit("naive").alias("model"), F.col("naive").alias("prediction"))
    wide = pivot_models(snaive.unionByName(naive), keys, ["snaive", "naive"])
    rows = test.join(wide, [*keys, "period"], "left")
    actual = F.col("actual")
    return rows.select(
        *keys, "period", "actual", "snaive", "naive",
        (F.try_divide(F.col("snaive"), actual) - 1).alias("snaive_err"),
        (F.try_divide(F.col("naive"), actual) - 1).alias("naive_err"),
    )


def candidate_predictions(split_rows: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Test-row predictions of the three simple candidates, in long form."""
    train = split_rows.where(F.col("split") == "train")
    recent = Window.partitionBy(*keys).orderBy(F.col("period").desc())
    mean12 = train.withColumn("_rn", F.row_number().over(recent)).where(F.col("_rn") <= 12).groupBy(*keys).agg(
        F.avg("volume").alias("_p2")
    )
    per_series = mean12.join(last_training_value(split_rows, keys), list(keys), "left")
    test = split_rows.where(F.col("split") == "test").join(seasonal_naive(series, keys), [*keys, "period"], "left")
    rows = test.join(per_series, list(keys))
    preds = F.array(
        F.struct(F.lit(0).alias("candidate_id"), F.col("snaive").alias("prediction")),
        F.struct(F.lit(1).alias("candidate_id"), F.col("naive").alias("prediction")),
        F.struct(F.lit(2).alias("candidate_id"), F.col("_p2").alias("prediction")),
    )
    return rows.select(*keys, "period", F.col("volume").alias("actual"), F.inline(preds))


def score(preds: DataFrame, keys: Sequence[str], candidate: str = "candidate_id", pairs: DataFrame | None = None) -> DataFrame:
    """RMSPE, RMSE and MAPE (fractions) over rows with actual and prediction, actual not 0.

    ``pairs`` lists the (series, candidate) rows to report, scored or not;
    by default those that have predictions.
    """
    y, p = F.col("actual"), F.col("prediction")
    scored = preds.where(y.isNotNull() & p.isNotNull() & (y != 0))
    e = y - p
    agg = scored.groupBy(*keys, candidate).agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg((e / y) * (e / y))).alias("rmspe"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e / y)).alias("mape"),
    )
    all_pairs = pairs if pairs is not None else preds.select(*keys, candidate).distinct()
    return all_pairs.join(agg, [*keys, candidate], "left").select(
        *keys, candidate, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rmspe", "rmse", "mape"
    )


def holdout_scores(series: DataFrame, keys: Sequence[str], cutoff="2021-12-31") -> DataFrame:
    """Scores of the three simple candidates on the rows after ``cutoff``."""
    split = S.split_by_date(series, cutoff, keys)
    preds = candidate_predictions(split, series, keys)
    trained = split.where(F.col("split") == "train").select(*keys).distinct()
    pairs = trained.select("*", F.explode(F.array(*[F.lit(c) for c in CANDIDATE_NAMES])).alias("candidate_id"))
    return score(preds, keys, pairs=pairs).select(*keys, F.col("candidate_id").cast("int"), "n", "rmspe", "rmse", "mape")


def score_rank(keys: Sequence[str], metric: str = "mape") -> Column:
    """Rank of a candidate within its series: lowest score first, nulls last, then the smallest id."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(metric).asc_nulls_last(), F.col("candidate_id")))


def best_model(scores: DataFrame, keys: Sequence[str], metric: str = "mape") -> DataFrame:
    """Lowest score per series; nulls last, then the smallest candidate id."""
    return scores.withColumn("_rn", score_rank(keys, metric)).where(F.col("_rn") == 1).select(*keys, "candidate_id", metric)


def naive_backtest(series: DataFrame, keys: Sequence[str], origins: int = 12, horizons: int = 3) -> DataFrame:
    """Rolling-origin naive forecasts from the latest origins, 1 to ``horizons`` months ahead."""
    w = Window.partitionBy(*keys).orderBy(F.col("period").desc())
    origin_rows = series.withColumn("_rn", F.row_number().over(w)).where(
        (F.col("_rn") >= 2) & (F.col("_rn") <= origins + 1)
    ).select(*keys, F.col("period").alias("origin"), F.col("volume").alias("forecast"))
    targets = origin_rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("h")).withColumn(
        "period", F.add_months("origin", F.col("h"))
    )
    actual = series.select(*keys, "period", F.col("volume").alias("actual"))
    return targets.join(actual, [*keys, "period"]).select(
        *keys, "origin", F.col("h").cast("int").alias("h"), "period", "actual", "forecast",
        (F.col("forecast") - F.col("actual")).alias("error"),
    )
