"""Jobs over the stored fact table: rollups and per-series bookkeeping.

Each job takes ``(spark, base)``, where ``base`` is the folder that holds the
stored tables, and returns a DataFrame. The SQL constants state in plain SQL
what the matching job returns; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.operators import series as S
from tambo.sources.tables import read_table

KEYS = ["company_code"]


def facts(spark: SparkSession, base: str) -> DataFrame:
    """The stored monthly fact table."""
    return read_table(spark, base, "monthly_facts")


def company_series(spark: SparkSession, base: str, start=S.DEFAULT_START, end=S.DEFAULT_END) -> DataFrame:
    """Monthly series of every company within the date range."""
    return S.rollup_series(facts(spark, base), KEYS, start, end)


def known_volumes(spark: SparkSession, base: str, end=S.DEFAULT_END) -> DataFrame:
    """Monthly volume of every company from its known values; a month without any is missing."""
    rows = facts(spark, base).where(F.col("period") <= F.lit(end).cast("date"))
    return rows.groupBy(*KEYS, "period").agg(F.sum("volume").alias("volume")).where(F.col("volume").isNotNull())


def monthly_series(spark: SparkSession, base: str) -> DataFrame:
    """National monthly series: all companies and areas rolled into one."""
    return S.rollup_series(facts(spark, base), [], S.DEFAULT_START, S.DEFAULT_END)


def company_monthly_series(spark: SparkSession, base: str) -> DataFrame:
    """The same rollup for every company at once."""
    return company_series(spark, base)


def stack_targets(spark: SparkSession, base: str) -> DataFrame:
    """Both forecast targets of every company series in long form."""
    return S.stack_targets(company_series(spark, base), KEYS)


def difference(spark: SparkSession, base: str) -> DataFrame:
    """First differences of every company's monthly volume."""
    return S.difference(company_series(spark, base), KEYS)


def series_tail(spark: SparkSession, base: str) -> DataFrame:
    """The five latest months of every company series."""
    return S.series_tail(company_series(spark, base), KEYS, 5)


def series_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Calendar months missing inside every company's stored history."""
    return S.series_gaps(facts(spark, base), KEYS)


def series_quality_status(spark: SparkSession, base: str) -> DataFrame:
    """Quality status of every company series for the model jobs."""
    return S.series_quality(company_series(spark, base), KEYS)


def future_frame(spark: SparkSession, base: str) -> DataFrame:
    """The 13 months after each company's last stored month."""
    return S.future_frame(facts(spark, base), KEYS, 13)


def calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows with year and month number."""
    return S.calendar_parts(facts(spark, base))


def split_last_n(spark: SparkSession, base: str) -> DataFrame:
    """Last six calendar months of each company series as holdout."""
    return S.split_last_n(company_series(spark, base), KEYS, 6)


def split_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Each company series split at 2021-12-31."""
    return S.split_by_date(company_series(spark, base), "2021-12-31", KEYS)


def split_by_fraction(spark: SparkSession, base: str) -> DataFrame:
    """The first 80% of each company series' rows as training rows."""
    return S.split_by_fraction(company_series(spark, base), 0.2, KEYS)


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row count and per-column type and non-null count of the fact table."""
    return S.table_profile(facts(spark, base))


def rows_per_period(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows, companies and exact repeats per month."""
    return S.rows_per_period(facts(spark, base))


def high_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Latest stored month of the fact table."""
    return S.high_watermark(facts(spark, base))


ROLLUP_SELECT = """
  CASE WHEN count(*) FILTER (WHERE volume IS NULL) > 0 THEN NULL ELSE sum(volume) END AS volume,
  CASE WHEN count(*) FILTER (WHERE volume IS NULL) > 0
         OR count(*) FILTER (WHERE volume <> 0 AND price IS NULL) > 0 THEN NULL
       ELSE sum(price * volume) FILTER (WHERE volume <> 0)
            / nullif(sum(volume) FILTER (WHERE volume <> 0), 0) END AS avg_price,
  CASE WHEN count(*) FILTER (WHERE volume IS NULL) > 0 THEN NULL ELSE sum(volume) END
       / day(last_day(period)) AS daily_volume"""

MONTHLY_SERIES_SQL = f"""
SELECT period,{ROLLUP_SELECT}
FROM monthly_facts
WHERE period BETWEEN DATE '2010-01-01' AND DATE '2023-06-30'
GROUP BY period
"""

COMPANY_MONTHLY_SERIES_SQL = f"""
SELECT company_code, period,{ROLLUP_SELECT}
FROM monthly_facts
WHERE period BETWEEN DATE '2010-01-01' AND DATE '2023-06-30'
GROUP BY company_code, period
"""

STACK_TARGETS_SQL = f"""
WITH s AS ({COMPANY_MONTHLY_SERIES_SQL})
SELECT company_code, period, 'volume' AS target, volume AS value FROM s
UNION ALL
SELECT company_code, period, 'daily_volume', daily_volume FROM s
"""

DIFFERENCE_SQL = f"""
WITH s AS ({COMPANY_MONTHLY_SERIES_SQL}),
d AS (SELECT company_code, period,
             volume - lag(volume) OVER (PARTITION BY company_code ORDER BY period) AS diff,
             row_number() OVER (PARTITION BY company_code ORDER BY period) AS rn
      FROM s)
SELECT company_code, period, diff FROM d WHERE rn > 1
"""

SERIES_TAIL_SQL = f"""
WITH s AS ({COMPANY_MONTHLY_SERIES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY company_code ORDER BY period DESC) AS rank FROM s)
SELECT company_code, period, CAST(rank AS INTEGER) AS rank, volume, avg_price, daily_volume FROM r WHERE rank <= 5
"""

SERIES_GAPS_SQL = """
WITH p AS (SELECT DISTINCT company_code, period FROM monthly_facts),
b AS (SELECT company_code, min(period) AS lo, max(period) AS hi FROM p GROUP BY company_code),
c AS (SELECT company_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM b)
SELECT c.company_code, c.period FROM c JOIN b USING (company_code)
WHERE c.period > b.lo AND c.period < b.hi
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.company_code = c.company_code AND p.period = c.period)
"""

SERIES_QUALITY_STATUS_SQL = f"""
WITH s AS ({COMPANY_MONTHLY_SERIES_SQL}),
a AS (SELECT company_code, count(*) AS months, min(period) AS first_period, max(period) AS last_period,
             count(*) FILTER (WHERE volume IS NULL) AS nulls,
             count(*) FILTER (WHERE volume <= 0) AS non_positive,
             min(volume) AS vmin, max(volume) AS vmax
      FROM s GROUP BY company_code),
m AS (SELECT *, date_diff('month', first_period, last_period) + 1 - months AS missing FROM a)
SELECT company_code, months, first_period, last_period, missing, nulls, non_positive,
       CASE WHEN months < 24 THEN 'too_short' WHEN missing > 0 THEN 'gappy'
            WHEN nulls > 0 THEN 'has_null' WHEN vmin = vmax THEN 'constant'
            WHEN non_positive > 0 THEN 'non_positive' ELSE 'ok' END AS status
FROM m
"""

FUTURE_FRAME_SQL = """
WITH l AS (SELECT company_code, max(period) AS last FROM monthly_facts GROUP BY company_code)
SELECT company_code, CAST(step AS INTEGER) AS step, CAST(last + step * INTERVAL 1 MONTH AS DATE) AS period
FROM l, range(1, 14) t(step)
"""

CALENDAR_PARTS_SQL = """
SELECT *, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month FROM monthly_facts
"""

SPLIT_LAST_N_SQL = f"""
WITH s AS ({COMPANY_MONTHLY_SERIES_SQL})
SELECT company_code, period,
       CASE WHEN period > max(period) OVER (PARTITION BY company_code) - INTERVAL 6 MONTH THEN 'test' ELSE 'train' END AS split,
       volume
FROM s
"""

SPLIT_BY_DATE_SQL = f"""
WITH s AS ({COMPANY_MONTHLY_SERIES_SQL})
SELECT company_code, period, CASE WHEN period <= DATE '2021-12-31' THEN 'train' ELSE 'test' END AS split, volume
FROM s
"""

SPLIT_BY_FRACTION_SQL = f"""
WITH s AS ({COMPANY_MONTHLY_SERIES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY company_code ORDER BY period) AS rn,
             count(*) OVER (PARTITION BY company_code) AS n FROM s)
SELECT company_code, period, CASE WHEN rn <= round_even(n * 0.8, 0) THEN 'train' ELSE 'test' END AS split, volume
FROM r
"""

TABLE_PROFILE_SQL = """
SELECT column_name AS "column", data_type, non_null, rows FROM (VALUES
  ('company_code', 'string', (SELECT count(company_code) FROM monthly_facts)),
  ('region', 'int', (SELECT count(region) FROM monthly_facts)),
  ('period', 'date', (SELECT count(period) FROM monthly_facts)),
  ('volume', 'double', (SELECT count(volume) FROM monthly_facts)),
  ('area_name', 'string', (SELECT count(area_name) FROM monthly_facts)),
  ('area_code', 'int', (SELECT count(area_code) FROM monthly_facts)),
  ('price', 'double', (SELECT count(price) FROM monthly_facts))
) t(column_name, data_type, non_null), (SELECT count(*) AS rows FROM monthly_facts)
"""

ROWS_PER_PERIOD_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM monthly_facts GROUP BY ALL)
SELECT period, sum(copies)::BIGINT AS rows, count(DISTINCT company_code) AS companies,
       (sum(copies) - count(*))::BIGINT AS repeated
FROM d GROUP BY period
"""

HIGH_WATERMARK_SQL = "SELECT max(period) AS mark FROM monthly_facts"
