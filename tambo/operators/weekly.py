"""Weekly forecasts from one regression that all companies share.

The logarithm of a company's weekly litres is its own level plus terms that are
the same for everybody: the time of year and whether a national strike week.
Only the terms' covariances within companies are needed to fit them, and Spark
adds those up, so companies with short histories profit from the others and the
fit costs one pass however many there are. A company's level comes from its
latest weeks.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weeks at the end of a company's history that set its level.
LEVEL_WEEKS = 8


def _terms() -> list[Column]:
    angle = F.datediff("week", F.lit("2020-01-01").cast("date")) * (2 * math.pi / 365.25)
    waves = [wave(angle * k) for k in (1, 2) for wave in (F.sin, F.cos)]
    return [F.col("event_flag").cast("double"), *waves]


def _shared_terms(train: DataFrame) -> np.ndarray:
    """Least-squares coefficients of the shared terms after each company's own mean is taken out."""
    names = [*[f"x{i}" for i in range(len(_terms()))], "y"]
    rows = train.select("company", *[t.alias(n) for t, n in zip(_terms(), names)], "y")
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    within = rows.groupBy("company").agg(*[(F.covar_pop(a, b) * F.count("*")).alias(f"{a}_{b}") for a, b in pairs])
    sums = within.agg(*[F.coalesce(F.sum(f"{a}_{b}"), F.lit(0.0)).alias(f"{a}_{b}") for a, b in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for a, b in pairs:
        i, j = names.index(a), names.index(b)
        products[i, j] = products[j, i] = sums[f"{a}_{b}"]
    return np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-9)[0]


def forecast_weeks(rows: DataFrame) -> DataFrame:
    """Forecast and error of every company's test weeks after its last training week.

    ``rows`` are parsed weekly lines. Of a company's repeated weeks the one with
    the largest volume counts. Test weeks give their dates and strike flags and
    nothing else to the forecast.
    """
    best = rows.groupBy("company", "split", "week").agg(F.max(F.struct("volume", "event_flag")).alias("r")).select("company", "split", "week", "r.*")
    train = best.where("split = 'train'").withColumn("y", F.log(F.greatest("volume", F.lit(1)).cast("double")))
    shared = F.lit(0.0)
    for weight, term in zip(_shared_terms(train).tolist(), _terms()):
        shared = shared + term * weight
    place = F.row_number().over(Window.partitionBy("company").orderBy(F.desc("week")))
    levels = train.withColumn("place", place).where(F.col("place") <= LEVEL_WEEKS).groupBy("company").agg(
        F.avg(F.col("y") - shared).alias("level"), F.max("week").alias("last")
    )
    ahead = best.where("split = 'test'").join(levels, "company").where(F.col("week") > F.col("last"))
    ahead = ahead.withColumn("forecast", F.exp(F.col("level") + shared))
    return ahead.select(
        "company", "week", F.floor(F.datediff("week", "last") / 7).cast("int").alias("h"), F.col("volume").alias("actual"), "forecast",
        (F.col("forecast") - F.col("volume")).alias("error"), (F.try_divide("forecast", "volume") - 1).alias("rel_error"),
    )


def company_scores(forecasts: DataFrame) -> DataFrame:
    """Weeks, mean absolute error and mean absolute relative error of every company."""
    return forecasts.groupBy("company").agg(
        F.count("*").alias("weeks"), F.avg(F.abs("error")).alias("mae"), F.avg(F.abs("rel_error")).alias("mean_rel_error")
    )
