"""Calendar features and the parameter grid of the model search.

The Fourier terms measure time in steps of the series' own median spacing
(about 31 days for monthly data), so a period of 365 means 365 steps, a slow
curve over decades rather than a yearly cycle. The yearly cycle itself is
captured by the models. All features are plain Column expressions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fourier periods (in time steps) and orders used for the slow calendar terms.
FOURIER_PERIODS = (365.0, 182.5, 91.25)
FOURIER_ORDERS = (1, 2, 3)
# The 12 terms the production model keeps (the others are removed from the recipe).
KEPT_FEATURES = (
    "sin_365_k1", "cos_365_k1", "sin_365_k2", "cos_365_k2", "sin_365_k3", "cos_365_k3",
    "sin_182_5_k1", "cos_182_5_k1", "sin_182_5_k3", "cos_182_5_k3",
    "cos_91_25_k2", "cos_91_25_k3",
)
# Exponential-smoothing options tried by the model search, in search order.
TREND_OPTIONS = ("add", "mul")
DAMPED_OPTIONS = (True, False)
SEASONAL_OPTIONS = ("add", "mul")
SEASONAL_PERIOD_OPTIONS = (4, 6, 12)


def feature_name(fn: str, period: float, k: int) -> str:
    """Column-safe feature name such as 'cos_182_5_k2'."""
    p = f"{period:g}".replace(".", "_")
    return f"{fn}_{p}_k{k}"


def all_features() -> list[tuple[str, str, float, int]]:
    """``(name, function, period, order)`` of the 18 Fourier terms."""
    return [(feature_name(fn, p, k), fn, p, k) for p in FOURIER_PERIODS for k in FOURIER_ORDERS for fn in ("sin", "cos")]


def time_step(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Median day gap between consecutive periods of each series (null for one row)."""
    w = Window.partitionBy(*keys).orderBy("period")
    gaps = series.select(*keys, F.datediff("period", F.lag("period").over(w)).alias("_gap"))
    return gaps.groupBy(*keys).agg(F.percentile("_gap", 0.5).alias("step"))


def fourier_terms(rows: DataFrame, keys: Sequence[str], names: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Long rows ``(keys, period, extra..., feature, value)`` from a ``step`` column."""
    t = F.unix_date("period") / F.col("step")
    wanted = set(names) if names else None
    entries = [
        F.struct(F.lit(name).alias("feature"), (F.sin if fn == "sin" else F.cos)(t * (2 * math.pi * k / p)).alias("value"))
        for name, fn, p, k in all_features()
        if wanted is None or name in wanted
    ]
    return rows.where(F.col("step").isNotNull()).select(*keys, "period", *extra, F.inline(F.array(*entries)))


def fourier_features(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All 18 terms for every series row."""
    rows = series.select(*keys, "period").join(time_step(series, keys), list(keys))
    return fourier_terms(rows, keys)


def feature_recipe(split_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The 12 kept terms for every row, with the step learned on training rows only."""
    step = time_step(split_rows.where(F.col("split") == "train"), keys)
    rows = split_rows.select(*keys, "period", "split").join(step, list(keys))
    return fourier_terms(rows, keys, KEPT_FEATURES, extra=["split"])


def feature_correlation(recipe: DataFrame, series: DataFrame, keys: Sequence[str], value: str = "volume") -> DataFrame:
    """Pearson correlation of each feature with the series over pairwise-complete rows."""
    rows = recipe.join(series.select(*keys, "period", F.col(value).alias("_y")), [*keys, "period"])
    r = F.try_divide(F.regr_sxy("_y", "value"), F.sqrt(F.regr_sxx("_y", "value") * F.regr_syy("_y", "value")))
    return rows.groupBy(*keys, "feature").agg(F.when(F.regr_count("_y", "value") >= 2, r).alias("r"))


def correlation_screen(corr: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Features whose absolute correlation reaches ``threshold`` (null r dropped)."""
    return corr.where(F.abs("r") >= threshold)


def candidates() -> list[tuple[int, str, bool, str, int]]:
    """The 24 smoothing candidates, last option varying fastest."""
    grid = itertools.product(TREND_OPTIONS, DAMPED_OPTIONS, SEASONAL_OPTIONS, SEASONAL_PERIOD_OPTIONS)
    return [(i, *c) for i, c in enumerate(grid)]


def parameter_grid(series_keys: DataFrame) -> DataFrame:
    """Every series paired with every candidate (generated per row, no join)."""
    entries = [
        F.struct(
            F.lit(i).alias("candidate_id"), F.lit(t).alias("trend"), F.lit(d).alias("damped"),
            F.lit(s).alias("seasonal"), F.lit(m).alias("seasonal_periods"),
        )
        for i, t, d, s, m in candidates()
    ]
    return series_keys.select("*", F.inline(F.array(*entries)))
