"""Diagnostics against SQL, NumPy brute force and planted patterns."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from .conftest import data


def months(n, start=dt.date(2010, 1, 1)):
    return [dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1) for i in range(n)]


def frame(spark, series: dict[str, list[float]]):
    rows = [(k, p, float(v)) for k, vals in series.items() for p, v in zip(months(len(vals)), vals)]
    return spark.createDataFrame(rows, "company_code string, period date, volume double")


def np_acf(x, lags):
    c = np.asarray(x, float) - np.mean(x)
    den = c @ c
    return [float(c[k:] @ c[: len(c) - k] / den) for k in range(lags + 1)]


def np_pacf(r, kmax):
    out, phi = [], []
    for k in range(1, kmax + 1):
        a = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        out.append(float(np.linalg.solve(a, np.array(r[1 : k + 1]))[-1]))
    return out


def test_normal_quantile_matches_stdlib(spark):
    from statistics import NormalDist

    from tambo.functions.columns import normal_quantile

    ps = [1e-6, 0.001, 0.02, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999, 1 - 1e-6]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile("p")).collect()]
    for p, q in zip(ps, got):
        exact = NormalDist().inv_cdf(p)
        tol = 1e-8 if 0.02425 <= p <= 0.97575 else 1e-5
        assert q == pytest.approx(exact, rel=tol, abs=1e-12)
