"""Shared fixtures: one local Spark session and helpers to compare results.

The test tables live under the folder named by the TEST_DATA_DIR environment
variable (it holds sf0.001, sf0.01, sf0.1 and a small ``odd`` copy with nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["area_codes", "event_weeks", "deliveries", "report_cells", "monthly_facts", "forecast_archive", "weekly_files"]


def data(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tambo-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tambo-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return data("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data("odd")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pd.notna(pdf[columns]), None)
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-7):
    """Spark result equals the expected frame as a multiset of rows (floats to ~9 digits)."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert _eq(x, y), (ra, rb)


def _eq(x, y) -> bool:
    import datetime as dt

    if isinstance(x, dt.datetime) and isinstance(y, dt.date) and not isinstance(y, dt.datetime):
        return x.date() == y
    if isinstance(y, dt.datetime) and isinstance(x, dt.date) and not isinstance(x, dt.datetime):
        return y.date() == x
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-7, abs_tol=1e-6)
    return x == y
