"""Monthly series: rollup of the fact table and per-series bookkeeping.

Every operator takes ``keys``, the columns that identify one series
(``["company_code"]`` for company series, ``[]`` for the single national
series). After the rollup a series has one row per month, so everything here
works on data that grows with the number of series, not with raw volume.
Windows are always partitioned by the series keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.columns import days_in_month, rollup_aggs, rollup_finish

DEFAULT_START = dt.date(2010, 1, 1)
DEFAULT_END = dt.date(2023, 6, 30)
TARGETS = ("volume", "daily_volume")


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def rollup_series(
    facts: DataFrame,
    keys: Sequence[str] = ("company_code",),
    start: dt.date | str | None = DEFAULT_START,
    end: dt.date | str | None = DEFAULT_END,
) -> DataFrame:
    """Volume, volume-weighted price and volume per day per series and month.

    Rows with ``start <= period <= end`` count, repeated copies included. The
    range filter is pushed into the Parquet scan; the aggregation combines
    map-side, so a company holding a large share of rows costs no more than
    any other.
    """
    keys = list(keys)
    rows = facts.select(*keys, "period", "volume", "price")
    if start is not None:
        rows = rows.where(F.col("period") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("period") <= F.lit(end).cast("date"))
    return rows.groupBy(*keys, "period").agg(*rollup_aggs()).select(*keys, "period", *rollup_finish())


def stack_targets(series: DataFrame, keys: Sequence[str] = ("company_code",)) -> DataFrame:
    """Both forecast targets in long form, ``(keys, period, target, value)``.

    Null values stay as rows, so a fit job sees every month of both targets.
    """
    return series.unpivot([*keys, "period"], list(TARGETS), "target", "value")


def difference(series: DataFrame, keys: Sequence[str] = ("company_code",), value: str = "volume") -> DataFrame:
    """First difference against the previous present month; the first row is dropped."""
    w = _window(keys).orderBy("period")
    return (
        series.select(*keys, "period", F.col(value).alias("_y"))
        .withColumn("_prev_period", F.lag("period").over(w))
        .withColumn("diff", F.col("_y") - F.lag("_y").over(w))
        .where(F.col("_prev_period").isNotNull())
        .select(*keys, "period", "diff")
    )


def series_tail(series: DataFrame, keys: Sequence[str] = ("company_code",), n: int = 5) -> DataFrame:
    """The ``n`` latest rows of every series, ``rank`` 1 for the latest."""
    w = _window(keys).orderBy(F.col("period").desc())
    return (
        series.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*keys, "period", "rank", "volume", "avg_price", "daily_volume")
    )


def month_span(first: str = "first_period", last: str = "last_period") -> F.Column:
    """Number of calendar months from ``first`` to ``last`` inclusive."""
    return (F.months_between(F.col(last), F.col(first)).cast("int") + 1).cast("bigint")


def series_gaps(facts: DataFrame, keys: Sequence[str] = ("company_code",)) -> DataFrame:
    """Calendar months strictly inside a series' span with no stored row.

    Present months are first reduced to distinct ``(keys, period)``; the
    calendar is generated per series (bounded by its month count) and compared
    with an anti join.
    """
    keys = list(keys)
    present = facts.select(*keys, "period").where(F.col("period").isNotNull()).distinct()
    bounds = present.groupBy(*keys).agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    calendar = bounds.where(F.months_between("_hi", "_lo") >= 2).select(
        *keys,
        F.explode(
            F.sequence(F.add_months("_lo", 1), F.add_months("_hi", -1), F.expr("INTERVAL 1 MONTH"))
        ).alias("period"),
    )
    return calendar.join(present, [*keys, "period"], "left_anti")


def series_quality(series: DataFrame, keys: Sequence[str] = ("company_code",), min_months: int = 24) -> DataFrame:
    """Status of every series so that unusable ones are set aside, not fatal.

    The first status that applies wins: ``too_short``, ``gappy``, ``has_null``,
    ``constant``, ``non_positive``, else ``ok``.
    """
    agg = series.groupBy(*keys).agg(
        F.count("*").alias("months"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_if(F.col("volume").isNull()).alias("nulls"),
        F.count_if(F.col("volume") <= 0).alias("non_positive"),
        F.min("volume").alias("_vmin"),
        F.max("volume").alias("_vmax"),
    )
    missing = month_span() - F.col("months")
    status = (
        F.when(F.col("months") < min_months, "too_short")
        .when(F.col("missing") > 0, "gappy")
        .when(F.col("nulls") > 0, "has_null")
        .when(F.col("_vmin") == F.col("_vmax"), "constant")
        .when(F.col("non_positive") > 0, "non_positive")
        .otherwise("ok")
    )
    return agg.withColumn("missing", missing).select(
        *keys, "months", "first_period", "last_period", "missing",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("non_positive").cast("bigint").alias("non_positive"),
        status.alias("status"),
    )


def with_status(series: DataFrame, keys: Sequence[str] = ("company_code",), min_months: int = 24) -> DataFrame:
    """Attach each series' quality status to its rows (a join on the keys)."""
    status = series_quality(series, keys, min_months).select(*keys, "status")
    return series.join(status, list(keys)) if keys else series.crossJoin(status)


def future_frame(facts: DataFrame, keys: Sequence[str] = ("company_code",), h: int = 13) -> DataFrame:
    """The ``h`` months after each series' last stored period."""
    last = facts.groupBy(*keys).agg(F.max("period").alias("_last")).where(F.col("_last").isNotNull())
    return last.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"), "_last"
    ).select(*keys, F.col("step").cast("int").alias("step"), F.add_months("_last", F.col("step")).alias("period"))


def calendar_parts(facts: DataFrame) -> DataFrame:
    """Fact rows with the year and month number of their period."""
    return facts.withColumns({"year": F.year("period"), "month": F.month("period")})


def split_last_n(series: DataFrame, keys: Sequence[str] = ("company_code",), n: int = 6, value: str = "volume") -> DataFrame:
    """The last ``n`` calendar months of each series are ``test``; gaps do not move the boundary."""
    last = F.max("period").over(_window(keys))
    split = F.when(F.col("period") > F.add_months(last, -n), "test").otherwise("train")
    return series.select(*keys, "period", split.alias("split"), F.col(value).alias(value))


def split_by_date(series: DataFrame, cutoff: dt.date | str = dt.date(2021, 12, 31), keys: Sequence[str] = ("company_code",), value: str = "volume") -> DataFrame:
    """``train`` up to and including ``cutoff``, ``test`` after it."""
    split = F.when(F.col("period") <= F.lit(cutoff).cast("date"), "train").otherwise("test")
    return series.select(*keys, "period", split.alias("split"), F.col(value).alias(value))


def split_by_fraction(series: DataFrame, f: float = 0.2, keys: Sequence[str] = ("company_code",), value: str = "volume") -> DataFrame:
    """The first ``round(n*(1-f))`` rows train (half to even, as Python rounds)."""
    w_all = _window(keys)
    rn = F.row_number().over(w_all.orderBy("period"))
    n_train = F.bround(F.count("*").over(w_all) * F.lit(1.0 - f), 0)
    split = F.when(rn <= n_train, "train").otherwise("test")
    return series.select(*keys, "period", split.alias("split"), F.col(value).alias(value))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: Spark type name, non-null count and table row count.

    A single aggregate pass over the table; the per-column rows are produced
    from that one row with ``inline``.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(
            F.lit(field.name).alias("column"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn_{i}").alias("non_null"),
            F.col("__rows").alias("rows"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def rows_per_period(facts: DataFrame) -> DataFrame:
    """Stored rows, companies and exact repeats per month.

    Exact copies collapse in a partial aggregate on all columns first, so a
    load appended many times does not pile up in one task.
    """
    distinct_rows = facts.groupBy(*facts.columns).agg(F.count("*").alias("_copies"))
    return distinct_rows.groupBy("period").agg(
        F.sum("_copies").alias("rows"),
        F.countDistinct("company_code").alias("companies"),
        (F.sum("_copies") - F.count("*")).alias("repeated"),
    )


def high_watermark(facts: DataFrame) -> DataFrame:
    """The latest stored period over the whole table (null when empty)."""
    return facts.agg(F.max("period").alias("mark"))


def daily_rate(volume: str, period: str = "period") -> F.Column:
    """A volume divided by the days of its month."""
    return F.try_divide(F.col(volume), days_in_month(period))
